WITH sign_ups AS (
    SELECT distinct_id AS user_id, min(created_at) AS signed_up_at
    FROM account_created
    WHERE distinct_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY distinct_id
), touches AS (
    SELECT DISTINCT s.user_id, v.event_seq, v.ingestion_ntz,
           CASE v.is_arbitrage_traffic WHEN true THEN 'bought' WHEN false THEN 'organic'
                ELSE 'unknown' END AS channel
    FROM sign_ups s
    JOIN (SELECT DISTINCT user_id, market, session_installation_id FROM screen_views) i
        ON i.user_id = s.user_id
    JOIN screen_views v
        ON v.market = i.market AND v.session_installation_id = i.session_installation_id
    WHERE v.user_id IS NULL
      AND v.ingestion_ntz >= signed_up_at - INTERVAL 14 DAY AND v.ingestion_ntz < signed_up_at
)
SELECT user_id, signed_up_at, count(event_seq) AS touches,
       count(*) FILTER (channel = 'bought') AS bought_touches,
       min(ingestion_ntz) AS first_touch_at,
       coalesce(first(channel ORDER BY ingestion_ntz, event_seq), 'none') AS first_channel,
       coalesce(last(channel ORDER BY ingestion_ntz, event_seq), 'none') AS last_channel
FROM sign_ups LEFT JOIN touches USING (user_id)
GROUP BY user_id, signed_up_at
