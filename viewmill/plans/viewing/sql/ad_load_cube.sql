SELECT grouping(content_owner, device_platform, distribution_tenant)::INTEGER AS rolled_up,
       content_owner, device_platform, distribution_tenant, count(DISTINCT user_id) AS users,
       sum(total_duration_sec)::BIGINT AS watch_seconds,
       (sum(started_ads_preroll) + sum(started_ads_midroll))::BIGINT AS ads,
       CASE WHEN watch_seconds > 0 THEN 3600 * ads / watch_seconds END AS ads_per_hour
FROM video_views
WHERE base_date > DATE '2024-06-30'
GROUP BY CUBE (content_owner, device_platform, distribution_tenant)
HAVING count(*) > 0
