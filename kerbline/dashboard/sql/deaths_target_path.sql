WITH actual AS (
    SELECT year, sum(killed)::BIGINT AS deaths_actual FROM valid_crash WHERE year <= 2024 GROUP BY ALL
),
axis AS (
    SELECT unnest(range(2012, 2031))::INT AS year,
        (SELECT deaths_actual FROM actual WHERE actual.year = 2019) AS baseline_deaths,
        (SELECT max(complete_year.year) FROM complete_year) AS latest
)
SELECT
    year, deaths_actual, baseline_deaths,
    if(year > 2018, baseline_deaths * (1 - (year - 2019) / 22), NULL) AS target_deaths,
    (deaths_actual - target_deaths) / nullif(target_deaths, 0) AS deaths_vs_target,
    (year = latest) IS TRUE AS is_latest_complete_year,
    CASE WHEN year = latest
        THEN 1 - pow(baseline_deaths / 2 / nullif(deaths_actual, 0), 1 / (2030 - latest))
    END AS required_annual_reduction
FROM axis LEFT JOIN actual USING (year)
