-- uses: daily_watch_time
SELECT platform AS device_platform, count(*) AS viewing_days, sum(seconds)::BIGINT AS watch_seconds,
       first(viewing_day ORDER BY seconds DESC, viewing_day) AS peak_date,
       max(seconds) AS peak_seconds
FROM daily_watch_time
GROUP BY ALL
