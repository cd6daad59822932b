SELECT object_key, uploaded_at, typed.*
FROM typed_records
WHERE source = 'archive' AND record_time::DATE BETWEEN DATE '2024-03-08' AND DATE '2024-03-09'
