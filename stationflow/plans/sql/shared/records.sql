-- Every record of the topic, the archive and the usable responses, parsed if it is an object.
SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text::JSON END AS record
FROM (
    SELECT 'topic' AS source, * FROM message_texts
    UNION ALL BY NAME
    SELECT 'archive' AS source, object_key, uploaded_at, body AS text FROM raw_archive
    UNION ALL BY NAME
    SELECT 'service' AS source,
           json_merge_patch(
               document -> '$.data.current_condition[0]',
               json_object('station_id', station_id,
                           'record_time', strftime(fetched_at, '%Y-%m-%d %H:%M:%S'))
           )::VARCHAR AS text
    FROM judged_responses
    WHERE outcome = 'ok'
)
