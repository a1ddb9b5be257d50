WITH numbers AS (
    SELECT passenger_id, pclass::DOUBLE AS pclass, if(isnan(age), NULL, age) AS age,
           sibsp::DOUBLE AS sibsp, parch::DOUBLE AS parch, if(isnan(fare), NULL, fare) AS fare
    FROM passengers
    WHERE survived IN (0, 1)
)
SELECT passenger_id,
       coalesce(COLUMNS(* EXCLUDE passenger_id), avg(COLUMNS(* EXCLUDE passenger_id)) OVER (), 0)
FROM numbers
