-- uses: passenger_split
SELECT split, survived, count(*) AS n_rows FROM passenger_split GROUP BY ALL
