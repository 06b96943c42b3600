WITH people AS (
    SELECT accident_no, count(*) AS listed,
        count(*) FILTER (regexp_full_match(inj_level, '0{0,8}1')) AS dead,
        (SELECT count(*) FROM vehicle WHERE vehicle.accident_no = person.accident_no) AS driven
    FROM person GROUP BY accident_no
),
made AS (SELECT try_cast(regexp_extract(vehicle_year_manuf, '^\d{1,9}$') AS INT) AS stated FROM vehicle)
SELECT
    count(*) FILTER (list_bool_or([regexp_full_match(n, '-\d+') FOR n IN [no_of_vehicles, no_persons,
        no_persons_killed, no_persons_inj_2, no_persons_inj_3, no_persons_not_inj]]))
        AS negative_counts,
    count(*) FILTER (persons::BIGINT - killed - seriously_hurt - otherwise_hurt - unhurt <> 0)
        AS total_mismatch,
    count(*) FILTER (vehicles = 0) AS zero_vehicles,
    count(*) FILTER (severity_code = 1 AND killed = 0) AS fatal_without_death,
    count(*) FILTER (severity_code <> 1 AND killed > 0) AS death_not_fatal,
    count(*) FILTER (severity_code = 2 AND seriously_hurt = 0) AS serious_without_injury,
    count(*) FILTER (persons <> listed) AS person_rows_differ,
    count(*) FILTER (killed <> dead) AS killed_rows_differ,
    count(*) FILTER (vehicles <> driven) AS vehicle_rows_differ,
    (SELECT count(vehicle_id) FROM person ANTI JOIN vehicle USING (accident_no, vehicle_id))
        AS vehicle_not_found,
    (SELECT count(*) FROM person WHERE age_group = 'Unknown') AS age_unknown,
    (SELECT count(*) FROM person WHERE sex = 'U') AS sex_unknown,
    (SELECT count(*) FROM vehicle WHERE vehicle_year_manuf IS NULL) AS year_blank,
    (SELECT count(*) FROM made WHERE stated = 0) AS year_zero,
    (SELECT count(*) FROM made WHERE stated > 2026) AS year_future
FROM read_crash LEFT JOIN people USING (accident_no)
