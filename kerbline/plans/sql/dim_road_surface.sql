SELECT
    road_surface_key, text AS surface_desc, condition_count, 'Dry' IN text AS has_dry,
    'Wet' IN text AS has_wet, 'Muddy' IN text AS has_muddy, 'Icy' IN text AS has_icy,
    'Snowy' IN text AS has_snowy, 'Unk.' IN text OR road_surface_key < 0 AS is_not_known,
    surface AS surface_category
FROM (
    SELECT row_number() OVER (ORDER BY surface_desc)::INT AS road_surface_key, surface_desc AS text,
        min(surface_parts) AS condition_count, surface
    FROM described_crash WHERE surface_desc IS NOT NULL GROUP BY surface_desc, surface
    UNION ALL SELECT -1, 'Unknown', 0, 'Not known'
)
