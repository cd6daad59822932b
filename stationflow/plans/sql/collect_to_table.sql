SELECT typed.*
FROM checked_records
WHERE source = 'service' AND reasons IS NULL AND station_id IN (SELECT station_id FROM places)
