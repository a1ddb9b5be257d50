SELECT *, total_watchtime_sec / 3600 AS total_watch_hours, DATE '2024-10-31' AS extracted_on
FROM user_factsheet
