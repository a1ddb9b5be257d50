-- uses: monthly_users_stitched, monthly_users_baseline
SELECT market, 'tracker' AS source, * EXCLUDE (market) FROM monthly_users_stitched
UNION ALL BY NAME
SELECT 'baseline' AS source, * FROM monthly_users_baseline
ORDER BY market, month_end NULLS LAST, source
