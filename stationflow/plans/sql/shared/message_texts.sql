-- Payloads as text with U+FFFD for invalid bytes. DuckDB writes a question mark for those, so
-- real question marks are first turned into their JSON escape.
SELECT msg_offset, published_at, payload,
       replace(decode(replace(payload::VARCHAR, '?', '\x5Cu003f')::BLOB, 'replace'),
               '?', chr(65533)) AS text
FROM weather_messages
