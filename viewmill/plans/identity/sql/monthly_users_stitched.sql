-- uses: stitched_events
SELECT market, last_day(event_time) AS month_end,
       count(DISTINCT distinct_id) AS users_without_identity_resolve,
       count(DISTINCT resolved_id) AS users_with_identity_resolve
FROM stitched_events
GROUP BY ALL
