SELECT
    weather_key, text AS weather_desc, condition_count, 'Clear' IN text AS has_clear,
    'Raining' IN text AS has_rain, 'Snowing' IN text AS has_snow, 'Fog' IN text AS has_fog,
    'Smoke' IN text AS has_smoke, 'Dust' IN text AS has_dust,
    'Strong winds' IN text AS has_strong_winds,
    'Not known' IN text OR weather_key < 0 AS is_not_known, weather AS weather_category
FROM (
    SELECT row_number() OVER (ORDER BY weather_desc)::INT AS weather_key, weather_desc AS text,
        min(weather_parts) AS condition_count, weather
    FROM described_crash WHERE weather_desc IS NOT NULL GROUP BY weather_desc, weather
    UNION ALL SELECT -1, 'Unknown', 0, 'Not known'
)
