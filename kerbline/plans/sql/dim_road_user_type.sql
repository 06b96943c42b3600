SELECT row_number() OVER (ORDER BY sort_order, road_user_type_desc)::INT AS road_user_type_key, *
FROM (
    SELECT road_user_type_desc,
        min(try_cast(regexp_extract(road_user_type, '^\d{1,9}$') AS INT)) AS sort_order
    FROM person GROUP BY ALL
)
WHERE road_user_type_desc IS NOT NULL AND sort_order IS NOT NULL
UNION ALL SELECT -1, 'Unknown', 99
