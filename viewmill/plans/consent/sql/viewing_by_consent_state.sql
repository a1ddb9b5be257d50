-- uses: consent_answers
SELECT v.base_date,
       CASE WHEN a.event_seq IS NULL THEN 'no_record' WHEN a.amazon_audiences THEN 'granted'
            WHEN NOT a.amazon_audiences THEN 'refused' ELSE 'unanswered' END AS consent_state,
       count(*) AS view_rows, count(DISTINCT v.user_id) AS users,
       sum(v.total_duration_sec)::BIGINT AS watch_seconds
FROM video_views v
ASOF LEFT JOIN consent_answers a
    ON v.user_id = a.user_id AND (v.base_date + 1)::TIMESTAMP > a.ingestion_time
WHERE v.base_date > DATE '2024-06-30'
GROUP BY ALL
