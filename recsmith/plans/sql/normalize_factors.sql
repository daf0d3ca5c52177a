WITH normed AS (
    SELECT id, sqrt(list_reduce(list_transform(features, lambda x: x::DOUBLE * x::DOUBLE), lambda acc, x: acc + x)) AS norm, features
    FROM movie_factors
)
SELECT id, norm, list_transform(features, lambda x: x::DOUBLE / (CASE WHEN norm = 0 THEN 1.0 ELSE norm END)) AS unit
FROM normed
