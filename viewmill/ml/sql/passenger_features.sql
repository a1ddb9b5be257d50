-- uses: filled_numbers
WITH labelled AS (
    SELECT passenger_id, survived, ['sex_' || sex, 'embarked_' || embarked] AS categories
    FROM passengers
    WHERE survived IN (0, 1)
), numbers AS (
    SELECT * FROM filled_numbers UNPIVOT (value FOR feature IN (pclass, age, sibsp, parch, fare))
)
SELECT passenger_id, feature, value, survived FROM numbers JOIN labelled USING (passenger_id)
UNION ALL
SELECT passenger_id, feature, list_contains(categories, feature)::DOUBLE, survived
FROM labelled, (SELECT DISTINCT unnest(categories) AS feature FROM labelled)
WHERE feature IS NOT NULL
