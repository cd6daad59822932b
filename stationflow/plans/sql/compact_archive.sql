WITH objects AS (
    SELECT object_key, body, min(uploaded_at) AS uploaded_at,
           regexp_extract(object_key, '_(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\.json$', 1) AS key_time
    FROM raw_archive
    GROUP BY ALL
)
SELECT coalesce(try_strptime(key_time, '%Y-%m-%d %H:%M:%S')::DATE::VARCHAR, 'undated')
           AS date_folder,
       count(*) AS n_objects, count(DISTINCT object_key) AS n_keys,
       sum(strlen(body))::BIGINT AS body_bytes,
       min(uploaded_at) AS first_upload, max(uploaded_at) AS last_upload
FROM objects
GROUP BY ALL
