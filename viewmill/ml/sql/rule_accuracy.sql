-- uses: passenger_split
SELECT split, avg(((sex IS NOT DISTINCT FROM 'female') = (survived = 1))::DOUBLE) AS accuracy
FROM passengers JOIN passenger_split USING (passenger_id, survived)
GROUP BY ALL
