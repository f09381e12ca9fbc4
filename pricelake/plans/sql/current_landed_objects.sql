WITH landable AS (
    SELECT replace(CASE WHEN starts_with(path, 'file:/srv/dropzone/raw/') THEN substr(path, 24) ELSE path END, '\', '/') AS key, modification_time, length, content FROM landed_files
    WHERE regexp_matches(lower(path), '\.(csv|jpg|jpeg|png|gif|parquet|json)$') AND NOT suffix(path, '/') AND content IS NOT NULL
), current AS (
    SELECT key, max(modification_time) AS modification_time, arg_max(length, modification_time) AS length,
           arg_max(content, modification_time) AS content
    FROM landable GROUP BY key
)
SELECT * FROM current
