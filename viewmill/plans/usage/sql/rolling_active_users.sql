-- uses: organic_views
WITH visits AS (
    SELECT DISTINCT market, base_date, visitor FROM organic_views WHERE visitor IS NOT NULL
)
SELECT d.market, d.base_date,
       count(DISTINCT visitor) FILTER (v.base_date = d.base_date) AS users_day,
       count(DISTINCT visitor) FILTER (v.base_date >= d.base_date - 14) AS users_14d,
       count(DISTINCT visitor) AS users_30d
FROM (SELECT DISTINCT market, base_date FROM visits) d
JOIN visits v ON v.market = d.market AND v.base_date BETWEEN d.base_date - 30 AND d.base_date
GROUP BY d.market, d.base_date
