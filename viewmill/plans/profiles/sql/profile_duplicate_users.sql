-- uses: reachable_accounts
SELECT user_id, count(*) AS profile_rows, count(DISTINCT email_hash) AS email_hashes,
       count(DISTINCT [total_video_views, total_watchtime_sec]) AS factsheet_versions
FROM reachable_accounts
GROUP BY ALL
HAVING count(*) > 1
