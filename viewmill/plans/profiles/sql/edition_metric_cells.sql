-- The viewing columns of each profile edition, as one row per user and column.
-- uses: edition_engagement
SELECT edition, user_id, metric || '_' || window_days || 'd' AS column_name, value
FROM edition_engagement
UNPIVOT (value FOR metric IN (COLUMNS(* EXCLUDE (edition, user_id, window_days))))
WHERE column_name <> 'vv_anime_14d'
