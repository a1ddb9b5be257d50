-- uses: edition_engagement, engagement_backfill
WITH both_sides AS (
    SELECT * FROM edition_engagement WHERE edition = 'current' AND user_id IS NOT NULL
    UNION ALL BY NAME
    SELECT 'proposed' AS edition, * EXCLUDE (as_of)
    FROM engagement_backfill
    WHERE as_of = DATE '2024-10-31'
), cells AS (
    SELECT user_id, window_days, metric, max(value) FILTER (edition = 'current') AS before,
           max(value) FILTER (edition = 'proposed') AS after
    FROM both_sides
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (edition, user_id, window_days))))
    GROUP BY ALL
)
SELECT window_days, metric, count(*) FILTER (before IS DISTINCT FROM after) AS changed_users,
       sum(before)::BIGINT AS current_total, sum(after)::BIGINT AS proposed_total
FROM cells
GROUP BY ALL
