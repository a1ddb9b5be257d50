-- uses: consent_answers
WITH user_days AS (
    SELECT user_id, DATE '2024-06-30' + unnest(range(124))::INTEGER AS report_date
    FROM (SELECT user_id FROM consent_answers UNION SELECT NULL)
), states AS (
    SELECT d.user_id, d.report_date, COLUMNS('_audiences|braze|hightouch')
    FROM user_days d
    ASOF LEFT JOIN consent_answers a
        ON d.user_id = a.user_id AND (d.report_date + 1)::TIMESTAMP > a.ingestion_time
), grants AS (
    SELECT report_date, flag_name, answer IS TRUE AS today,
           lag(answer IS TRUE) OVER (PARTITION BY user_id, flag_name ORDER BY report_date) AS before
    FROM states
    UNPIVOT INCLUDE NULLS (answer FOR flag_name IN (COLUMNS(* EXCLUDE (user_id, report_date))))
)
SELECT report_date, flag_name, count(*) FILTER (today) AS granted_users,
       count(*) FILTER (today AND NOT before) AS gained,
       count(*) FILTER (before AND NOT today) AS lost
FROM grants
WHERE report_date >= DATE '2024-07-01'
GROUP BY ALL
