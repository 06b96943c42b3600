WITH area AS (
    SELECT
        r.lga_name, report_year,
        count(*) FILTER (year = report_year) AS n,
        count(*) FILTER (year + 1 = report_year) AS n_before,
        count(*) FILTER (year = report_year AND is_ksi) AS ksi,
        count(*) FILTER (year + 1 = report_year AND is_ksi) AS ksi_before,
        sum(if(year = report_year, killed, 0))::BIGINT AS deaths,
        sum(if(year + 1 = report_year, killed, 0))::BIGINT AS deaths_before
    FROM area_report AS r JOIN placed_crash ON current_lga = r.lga_name
    GROUP BY r.lga_name, report_year
)
SELECT
    lga_name, report_year,
    n AS crashes, n_before AS prev_crashes, (n - n_before) / nullif(n_before, 0) AS crashes_change,
    ksi AS ksi_crashes, ksi_before AS prev_ksi_crashes,
    (ksi - ksi_before) / nullif(ksi_before, 0) AS ksi_change,
    deaths AS persons_killed, deaths_before AS prev_persons_killed,
    (deaths - deaths_before) / nullif(deaths_before, 0) AS killed_change,
    ifnull(ksi / nullif(n, 0), 0) AS ksi_share,
    (SELECT round(1000 * count(*) FILTER (is_ksi) / nullif(count(*), 0)) / 10
        FROM valid_crash WHERE year = report_year) AS state_ksi_share_pct
FROM area
WHERE report_year IN (SELECT unnest([year, year + 1]) FROM valid_crash)
