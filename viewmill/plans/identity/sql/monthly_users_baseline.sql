-- uses: organic_views
SELECT market, month_end, count(DISTINCT visitor) AS users_with_identity_resolve
FROM organic_views
GROUP BY ALL
