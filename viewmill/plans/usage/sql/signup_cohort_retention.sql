WITH accounts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month_end) AS cohort_users
    FROM (SELECT distinct_id AS user_id, last_day(min(created_at)) AS cohort_month_end
          FROM account_created
          WHERE distinct_id IS NOT NULL AND created_at IS NOT NULL
          GROUP BY ALL)
), visits AS (
    SELECT *, date_diff('month', cohort_month_end, base_date)::INTEGER AS months_since
    FROM accounts JOIN screen_views USING (user_id)
)
SELECT cohort_month_end, months_since, cohort_users, count(DISTINCT user_id) AS active_users,
       active_users / cohort_users AS retention
FROM visits
WHERE months_since >= 0
GROUP BY cohort_month_end, months_since, cohort_users
