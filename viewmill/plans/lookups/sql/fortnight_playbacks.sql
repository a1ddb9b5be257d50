-- uses: playbacks
SELECT *, base_date >= DATE '2024-10-25' AS in_audience_week
FROM playbacks
WHERE base_date >= DATE '2024-10-17'
