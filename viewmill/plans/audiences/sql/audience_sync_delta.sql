-- uses: consent_messages
WITH days AS (FROM (VALUES (DATE '2024-10-30', -1), (DATE '2024-10-31', 1)) AS days(day, sign)),
heavy AS (
    SELECT day, sign, user_id
    FROM video_views JOIN days ON base_date BETWEEN day - 6 AND day
    WHERE device_platform = 'ott' AND starts_with(user_id, 'JNDE')
    GROUP BY ALL
    HAVING sum(total_duration_sec) >= 14400
), answers AS (
    SELECT *
    FROM consent_messages JOIN days ON consent_date <= day
    WHERE consent_date > DATE '2024-06-30' AND NOT contains(coalesce(url, ''), 'ssogate')
    QUALIFY row_number() OVER (PARTITION BY day, user_id
                               ORDER BY ingestion_time DESC, event_seq DESC) = 1
), consenting AS (
    SELECT day, user_id, destination
    FROM answers UNPIVOT (flag FOR destination IN (COLUMNS('_audiences|braze')))
    WHERE flag
), moves AS (
    SELECT destination, user_id, sum(sign) AS direction
    FROM heavy JOIN consenting USING (day, user_id)
    GROUP BY ALL
)
SELECT destination, user_id, if(direction > 0, 'add', 'remove') AS sync_action,
       CASE WHEN (SELECT count(*) FROM heavy h WHERE h.user_id = m.user_id) = 2 THEN 'consent'
            WHEN (SELECT count(*) FROM consenting c
                  WHERE c.user_id = m.user_id AND c.destination = m.destination) = 2 THEN 'viewing'
            ELSE 'both' END AS reason
FROM moves m
WHERE direction <> 0
