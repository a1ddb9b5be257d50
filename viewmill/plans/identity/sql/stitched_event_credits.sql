-- uses: stitched_events
SELECT market, resolved_id, count(*) FILTER (user_id = resolved_id) AS own_events,
       count(*) FILTER (user_id IS NULL) AS anonymous_events,
       count(*) FILTER (user_id <> resolved_id) AS foreign_events
FROM stitched_events
GROUP BY market, resolved_id
