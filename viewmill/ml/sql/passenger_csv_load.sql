WITH records AS (
    SELECT line_no,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM passenger_lines
    WHERE regexp_full_match(csv_line || ',', '(("([^"]|"")*"|[^",]*),){12}')
)
SELECT line_no, TRY_CAST(f[1] AS BIGINT) AS passenger_id, TRY_CAST(f[2] AS INTEGER) AS survived,
       TRY_CAST(f[3] AS INTEGER) AS pclass, f[4] AS full_name, f[5] AS sex,
       TRY_CAST(f[6] AS DOUBLE) AS age, TRY_CAST(f[7] AS INTEGER) AS sibsp,
       TRY_CAST(f[8] AS INTEGER) AS parch, f[9] AS ticket, TRY_CAST(f[10] AS DOUBLE) AS fare,
       f[11] AS cabin, f[12] AS embarked
FROM records
WHERE list_bool_and([coalesce(f[i], '0') SIMILAR TO '[+-]?\d+' FOR i IN [1, 2, 3, 7, 8]])
  AND list_bool_and([coalesce(f[i], '0') SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)' FOR i IN [6, 10]])
