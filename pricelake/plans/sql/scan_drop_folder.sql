SELECT path, replace(CASE WHEN starts_with(path, 'file:/srv/dropzone/raw/') THEN substr(path, 24) ELSE path END, '\', '/') AS key, max(modification_time) AS modification_time,
       arg_max(length, modification_time) AS length
FROM landed_files WHERE NOT suffix(path, '/') GROUP BY path
