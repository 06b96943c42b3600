WITH resident AS (
    SELECT
        -- Unicode upper-cases a sharp s to two letters, which DuckDB's upper() does not.
        column_2.replace(' (Sth.)', '').replace('Greater ', '').trim(' ').replace('ß', 'ss').upper()
            AS area,
        (sum(try_cast(cell AS BIGINT)) FILTER (1998 + heading[8:]::INT IN (FROM complete_year)))::BIGINT
            AS person_years
    FROM (
        UNPIVOT population_sheet ON COLUMNS(* EXCLUDE (sheet_row, column_1, column_2))
        INTO NAME heading VALUE cell
    )
    WHERE sheet_row > 6 AND regexp_full_match(cell, '\d{1,9}')
        AND try_cast(regexp_extract(column_1, '^\d{1,9}$') AS INT) BETWEEN 20000 AND 28999
    GROUP BY 1
),
counted AS (
    SELECT current_lga AS lga_name, count(*) FILTER (year <= 2024) AS crashes,
        count(*) FILTER (year <= 2024 AND is_ksi) AS ksi_crashes
    FROM (FROM placed_crash UNION ALL BY NAME SELECT 'Unknown' AS current_lga)
    GROUP BY current_lga
),
rated AS (
    SELECT
        counted.*, person_years, 100000 * ksi_crashes / nullif(person_years, 0) AS ksi_per_100k,
        100000 * sum(if(area IS NULL, 0, ksi_crashes)) OVER () / nullif(sum(person_years) OVER (), 0)
            AS state_ksi_per_100k
    FROM counted LEFT JOIN resident ON area = lga_name
)
SELECT
    *, (ksi_per_100k - state_ksi_per_100k) / nullif(state_ksi_per_100k, 0) AS rate_vs_state,
    if(ksi_per_100k >= 0, rank() OVER (ORDER BY ksi_per_100k DESC NULLS LAST), NULL)::INT AS rate_rank
FROM rated
