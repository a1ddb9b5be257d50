WITH cells AS (
    SELECT unnest(['total_duration_sec', 'started_ads_preroll', 'started_ads_midroll'])
               AS column_name,
           unnest([total_duration_sec, started_ads_preroll, started_ads_midroll])::DOUBLE AS value
    FROM (SELECT 1) LEFT JOIN video_views ON true
)
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM cells
GROUP BY ALL
