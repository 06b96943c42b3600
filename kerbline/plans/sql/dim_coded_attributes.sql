WITH listed AS (
    SELECT unnest(['severity', 'accident_type', 'light_condition', 'road_geometry', 'inj_level'])
        AS dimension
),
member AS (
    SELECT
        dimension,
        row_number() OVER (PARTITION BY dimension ORDER BY try_cast(code AS INT))::INT AS member_key,
        try_cast(code AS INT) AS code, description
    FROM listed JOIN code_lookup ON lookup = dimension
    UNION ALL
    SELECT dimension, -1, NULL, 'Unknown' FROM listed
)
SELECT
    *,
    if(dimension = 'severity', ifnull(code, 0) = 1, NULL) AS is_fatal,
    if(dimension = 'severity', ifnull(code, 0) IN (1, 2), NULL) AS is_fatal_or_serious,
    if(dimension = 'light_condition' AND code BETWEEN 1 AND 6, code > 2, NULL) AS is_dark,
    if(dimension = 'road_geometry' AND code BETWEEN 1 AND 8, code < 5, NULL) AS is_intersection
FROM member
