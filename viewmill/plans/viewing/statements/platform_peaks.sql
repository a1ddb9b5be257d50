-- Each platform's total watch time and its best day. Ties go to the earliest day.
SELECT platform AS device_platform,
       count(*) AS viewing_days,
       sum(seconds) AS watch_seconds,
       min_by(viewing_day, struct(-seconds, viewing_day)) AS peak_date,
       max(seconds) AS peak_seconds
FROM daily_watch_time
GROUP BY platform
