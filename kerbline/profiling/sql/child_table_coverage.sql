WITH child AS (SELECT table_name FROM raw_table WHERE table_name <> 'accident'),
listed AS (
    SELECT table_name, accident_no, count(*) AS n
    FROM raw_row WHERE accident_no IS NOT NULL GROUP BY ALL
),
gap AS (
    FROM (SELECT table_name, accident_no, crash_date FROM child JOIN read_crash ON accident_no >= '')
    ANTI JOIN listed USING (table_name, accident_no)
),
gap_month AS (
    SELECT table_name, strftime(crash_date, '%Y-%m') AS month, count(*) AS n
    FROM gap WHERE crash_date IS NOT NULL GROUP BY ALL
)
SELECT
    table_name,
    (SELECT count(*) FROM listed ANTI JOIN accident USING (accident_no)
        WHERE listed.table_name = child.table_name) AS orphan_keys,
    (SELECT ifnull(max(n), 0) FROM listed WHERE listed.table_name = child.table_name)
        AS max_rows_per_crash,
    count(accident_no) AS crashes_without_rows,
    min(crash_date) AS missing_date_min, max(crash_date) AS missing_date_max,
    count(*) FILTER (crash_date > DATE '2025-07-31') AS missing_recent,
    (SELECT ifnull(list(month ORDER BY -n, month), [])[:3] FROM gap_month
        WHERE gap_month.table_name = child.table_name) AS busiest_missing_months
FROM child LEFT JOIN gap USING (table_name)
GROUP BY table_name
