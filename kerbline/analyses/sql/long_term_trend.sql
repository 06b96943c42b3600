WITH yearly AS (
    SELECT
        year,
        unnest(['Injury crashes', 'Fatal or serious injury (KSI) crashes', 'Fatal crashes',
            'Persons killed']) AS measure,
        unnest([count(*), count(*) FILTER (is_ksi), count(*) FILTER (is_fatal), sum(killed)]) AS total
    FROM valid_crash WHERE year <= 2024 GROUP BY year
),
fitted AS (
    SELECT measure, avg(if(year < 2015, total, NULL)) AS early,
        avg(if(year > 2021, total, NULL)) AS late,
        if(count(*) > 1, regr_slope(total, year), NULL) AS slope
    FROM yearly GROUP BY measure
)
SELECT
    measure, round(early)::BIGINT AS avg_2012_2014, round(late)::BIGINT AS avg_2022_2024,
    round(round(1000 * (late / nullif(early, 0) - 1), 8))::BIGINT / 10 AS change_pct,
    round(round(10 * slope, 8))::BIGINT / 10 AS trend_per_year
FROM fitted
