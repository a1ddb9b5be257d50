SELECT created_at::DATE::TIMESTAMP AS day_start, count(*) AS sign_ups
FROM account_created
GROUP BY ALL
