-- The account records that are JSON objects.
SELECT record
FROM (SELECT TRY_CAST(record_content AS JSON) AS record FROM user_snapshots)
WHERE json_type(record) = 'OBJECT'
