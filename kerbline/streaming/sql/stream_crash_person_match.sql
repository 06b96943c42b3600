SELECT
    accident_no, ifnull(copies, 0) AS crash_rows, ifnull(listed, 0) AS person_rows, declared_persons,
    CASE WHEN copies IS NULL THEN 'orphan' WHEN listed IS NULL THEN 'awaiting_people'
        WHEN listed = declared_persons THEN 'complete' ELSE 'mismatch' END AS status
FROM (
    SELECT accident_no, copies, first(persons ORDER BY source_row_number) AS declared_persons
    FROM read_crash GROUP BY ALL
)
FULL JOIN (SELECT accident_no, count(*) AS listed FROM person GROUP BY ALL) USING (accident_no)
WHERE accident_no IS NOT NULL
