SELECT DISTINCT path, replace(CASE WHEN starts_with(path, 'file:/srv/dropzone/raw/') THEN substr(path, 24) ELSE path END, '\', '/') AS key FROM landed_files WHERE NOT suffix(path, '/')
