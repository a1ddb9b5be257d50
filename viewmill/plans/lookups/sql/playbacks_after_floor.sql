-- uses: playbacks
SELECT * FROM playbacks WHERE base_date >= DATE '2024-07-01'
