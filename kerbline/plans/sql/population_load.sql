SELECT
    sheet_row, 1998 + heading[8:]::INT AS year,
    try_cast(regexp_extract(column_1, '^\d{1,9}$') AS INT) AS lga_code, column_2 AS source_name,
    -- Unicode upper-cases a sharp s to two letters, which DuckDB's upper() does not.
    column_2.replace(' (Sth.)', '').replace('Greater ', '').trim(' ').replace('ß', 'ss').upper()
        AS lga_name,
    try_cast(regexp_extract(cell, '^\d{1,9}$') AS BIGINT) AS population
FROM (
    UNPIVOT population_sheet ON COLUMNS(* EXCLUDE (sheet_row, column_1, column_2))
    INTO NAME heading VALUE cell
)
WHERE sheet_row > 6 AND lga_code BETWEEN 20000 AND 28999 AND population IS NOT NULL
