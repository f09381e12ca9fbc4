WITH version AS (
    SELECT replace(CASE WHEN starts_with(path, 'file:/srv/dropzone/raw/') THEN substr(path, 24) ELSE path END, '\', '/') AS key,
           modification_time, content IS NOT NULL AS readable
    FROM landed_files WHERE regexp_matches(lower(path), '\.(csv|jpg|jpeg|png|gif|parquet|json)$')
), removed AS (
    SELECT replace(CASE WHEN starts_with(path, 'file:/srv/dropzone/raw/') THEN substr(path, 24) ELSE path END, '\', '/') AS key,
           max(removed_at) AS removed_at
    FROM removed_files GROUP BY ALL HAVING key IS NOT NULL
), object AS (
    SELECT key, max(modification_time) FILTER (readable) AS landed_time, max(modification_time) AS seen FROM version GROUP BY key
), present AS (
    SELECT key, landed_time, CASE WHEN removed_at >= seen THEN NULL ELSE seen END AS folder_time
    FROM object LEFT JOIN removed USING (key)
)
SELECT key, landed_time, folder_time,
       CASE WHEN folder_time IS NULL THEN 'source_removed' WHEN landed_time IS NULL THEN 'never_landed'
            WHEN landed_time < folder_time THEN 'outdated' ELSE 'current' END AS state
FROM present
