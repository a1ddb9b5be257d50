WITH RECURSIVE messages AS (
    SELECT row_number() OVER () AS message_no, *
    FROM (SELECT 'consent_events' AS table_name, record_content FROM consent_events
          UNION ALL SELECT 'user_snapshots', record_content FROM user_snapshots)
), members(table_name, message_no, json_path, value) AS (
    SELECT table_name, message_no, '$', TRY_CAST(record_content AS JSON) FROM messages
    UNION ALL
    SELECT table_name, message_no, json_path || '.' || child.key, child.value
    FROM (SELECT *, unnest(map_entries(value::MAP(VARCHAR, JSON))) AS child
          FROM members
          WHERE json_type(value) = 'OBJECT')
)
SELECT table_name, json_path,
       CASE coalesce(json_type(value), if(json_path = '$', 'INVALID', 'NULL'))
            WHEN 'INVALID' THEN 'invalid' WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object'
            WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            ELSE 'number' END AS json_type,
       count(DISTINCT message_no) AS messages
FROM members
GROUP BY ALL
