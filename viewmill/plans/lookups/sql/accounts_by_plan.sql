-- uses: account_versions
SELECT country, plan, count(DISTINCT user_id) AS accounts FROM account_versions GROUP BY ALL
