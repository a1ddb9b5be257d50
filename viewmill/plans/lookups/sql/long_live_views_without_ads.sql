SELECT user_id, entitlement_id, base_date, total_duration_sec, livestream_type, started_ads_preroll,
       started_ads_midroll
FROM video_views
WHERE livestream_type <> 'odc' AND total_duration_sec >= 1800
  AND 0 IN (started_ads_preroll, started_ads_midroll)
