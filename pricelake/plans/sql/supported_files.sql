WITH p AS (SELECT DISTINCT path FROM landed_files WHERE NOT suffix(path, '/')),
     s AS (SELECT path, regexp_extract(path, '[^/]*$') AS segment FROM p)
SELECT path, CASE WHEN contains(segment, '.') THEN lower(regexp_extract(segment, '[^.]*$')) END AS extension,
       regexp_matches(lower(path), '\.(csv|jpg|jpeg|png|gif|parquet|json)$') AS supported
FROM s
