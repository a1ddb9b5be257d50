-- The figures that the report on frequent ids estimates.
SELECT id_column, id_value, count(*) AS true_rows,
       sum(count(*)) OVER (PARTITION BY id_column)::BIGINT AS n_rows
FROM (SELECT 'video_views.user_id' AS id_column, user_id AS id_value FROM video_views
      UNION ALL
      SELECT 'screen_views.session_installation_id', session_installation_id FROM screen_views
      UNION ALL
      SELECT 'tracker_views.device_id', device_id FROM tracker_views)
WHERE id_value IS NOT NULL
GROUP BY id_column, id_value
