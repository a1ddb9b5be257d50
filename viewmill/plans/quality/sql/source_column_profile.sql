WITH cells AS (
    SELECT 'video_views' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM video_views)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'screen_views', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM screen_views)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'tracker_views', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM tracker_views)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'user_factsheet', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM user_factsheet)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT 'video_views' AS table_name, * FROM (DESCRIBE video_views)
    UNION ALL SELECT 'screen_views', * FROM (DESCRIBE screen_views)
    UNION ALL SELECT 'tracker_views', * FROM (DESCRIBE tracker_views)
    UNION ALL SELECT 'user_factsheet', * FROM (DESCRIBE user_factsheet)
), counted AS (
    SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS occurrences
    FROM cells
)
SELECT table_name, column_name, count(occurrences) AS n_rows, n_rows - count(value) AS n_null,
       count(DISTINCT value) AS n_distinct, coalesce(max(occurrences), 0) AS top_count,
       CASE WHEN column_type = 'VARCHAR'
            THEN count(*) FILTER (value = '' OR value <> trim(value, ' ')) END AS n_untidy
FROM declared LEFT JOIN counted USING (table_name, column_name)
GROUP BY table_name, column_name, column_type
