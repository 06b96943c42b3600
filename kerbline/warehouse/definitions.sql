-- The warehouse's terms as DuckDB common table expressions, shared by all cross-check statements.
WITH
read_crash AS (
    SELECT
        *,
        regexp_full_match(accident_no, 'T[0-9]{11}') IS TRUE AS well_numbered,
        count(*) OVER (PARTITION BY accident_no) AS copies,
        CASE WHEN regexp_full_match(accident_date, '\d{4}-\d\d-\d\d') AND accident_date >= '0001'
            THEN try_cast(accident_date AS DATE) END AS crash_date,
        CASE WHEN regexp_full_match(accident_time, '([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
            THEN left(accident_time || ':00', 8) END AS crash_time,
        try_cast(regexp_extract(node_id, '^-?\d{1,18}$') AS BIGINT) AS node_number,
        try_cast(regexp_extract(severity, '^\d{1,9}$') AS INT) AS severity_code,
        try_cast(regexp_extract(accident_type, '^\d{1,9}$') AS INT) AS accident_type_code,
        try_cast(regexp_extract(dca_code, '^\d{1,9}$') AS INT) AS movement_code,
        try_cast(regexp_extract(light_condition, '^\d{1,9}$') AS INT) AS light_condition_code,
        try_cast(regexp_extract(road_geometry, '^\d{1,9}$') AS INT) AS road_geometry_code,
        try_cast(regexp_extract(no_of_vehicles, '^\d{1,9}$') AS INT) AS vehicles,
        try_cast(regexp_extract(no_persons_killed, '^\d{1,9}$') AS INT) AS killed,
        try_cast(regexp_extract(no_persons_inj_2, '^\d{1,9}$') AS INT) AS seriously_hurt,
        try_cast(regexp_extract(no_persons_inj_3, '^\d{1,9}$') AS INT) AS otherwise_hurt,
        try_cast(regexp_extract(no_persons_not_inj, '^\d{1,9}$') AS INT) AS unhurt,
        try_cast(regexp_extract(no_persons, '^\d{1,9}$') AS INT) AS persons,
        (crash_date BETWEEN DATE '2012-01-01' AND DATE '2026-06-30') IS TRUE AS in_range,
        (vehicles >= 0 AND persons = killed::BIGINT + seriously_hurt + otherwise_hurt + unhurt)
            IS TRUE AS adds_up,
        well_numbered AND in_range AND adds_up
            AND crash_time IS NOT NULL AND node_number IS NOT NULL AS is_sound
    FROM accident
),
valid_crash AS (
    SELECT
        * EXCLUDE (node_id),
        CASE WHEN node_number > 0 THEN node_number END AS node_id,
        year(crash_date)::INT AS year,
        left(crash_time, 2)::INT AS hour,
        (severity_code = 1) IS TRUE AS is_fatal,
        (severity_code IN (1, 2)) IS TRUE AS is_ksi,
        CASE WHEN isodow(crash_date) > 5 THEN 'Weekend' ELSE 'Weekday' END AS day_type,
        printf('%02d:00-%02d:59', hour, hour) AS hour_label,
        CASE WHEN hour < 6 THEN 1 WHEN hour < 10 THEN 2 WHEN hour < 15 THEN 3 WHEN hour < 19 THEN 4
            ELSE 5 END AS time_band_sort,
        ['Night (00-05)', 'Morning peak (06-09)', 'Daytime (10-14)', 'Afternoon peak (15-18)',
            'Evening (19-23)'][time_band_sort] AS time_band,
        CASE WHEN speed_zone NOT IN ('777', '888', '999')
            THEN try_cast(regexp_extract(speed_zone, '^\d{3}$') AS INT) END AS speed_limit_kmh,
        CASE WHEN speed_limit_kmh IS NULL THEN 5 WHEN speed_limit_kmh > 90 THEN 4
            WHEN speed_limit_kmh > 70 THEN 3 WHEN speed_limit_kmh > 50 THEN 2
            ELSE 1 END AS speed_band_sort,
        ['50 km/h or less', '60-70 km/h', '75-90 km/h', '100-110 km/h',
            'Special code / unknown'][speed_band_sort] AS speed_band
    FROM read_crash
    WHERE is_sound AND copies = 1
),
calendar AS (
    SELECT unnest(generate_series(DATE '2012-01-01', last_day, INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT make_date(max(year), 12, 31) AS last_day FROM valid_crash)
),
complete_day AS (SELECT day FROM calendar WHERE year(day) <= 2024),
complete_year AS (SELECT DISTINCT year(day)::INT AS year FROM complete_day),
child_row AS (
    SELECT 'person' AS source_table, source_row_number, accident_no, person_id AS detail_key,
        true AS is_detail FROM person
    UNION ALL SELECT 'vehicle', source_row_number, accident_no, vehicle_id, true FROM vehicle
    UNION ALL SELECT 'atmospheric_cond', source_row_number, accident_no, atmosph_cond, true
        FROM atmospheric_cond
    UNION ALL SELECT 'road_surface_cond', source_row_number, accident_no, surface_cond, true
        FROM road_surface_cond
    UNION ALL SELECT 'sub_dca', source_row_number, accident_no, sub_dca_code, true FROM sub_dca
    UNION ALL SELECT 'accident_node', source_row_number, accident_no, NULL, false FROM accident_node
    UNION ALL SELECT 'accident_location', source_row_number, accident_no, NULL, false
        FROM accident_location
),
rejection AS (
    SELECT 'accident' AS source_table, source_row_number, rule_id, accident_no
    FROM read_crash, LATERAL (VALUES
        ('DQ01', NOT well_numbered OR copies > 1), ('DQ02', NOT in_range),
        ('DQ03', crash_time IS NULL), ('DQ07', NOT adds_up), ('DQ30', node_number IS NULL)
    ) AS verdict (rule_id, fails)
    WHERE fails
    UNION ALL
    SELECT source_table, source_row_number, 'DQ16', accident_no
    FROM child_row ANTI JOIN valid_crash USING (accident_no)
    UNION ALL
    SELECT source_table, source_row_number, 'DQ27', accident_no
    FROM child_row
    WHERE is_detail
    QUALIFY detail_key IS NULL
        OR count(accident_no) OVER (PARTITION BY source_table, accident_no, detail_key) > 1
),
kept_person AS (
    FROM person WHERE source_row_number NOT IN (
        SELECT source_row_number FROM rejection WHERE source_table = 'person')
),
kept_vehicle AS (
    FROM vehicle WHERE source_row_number NOT IN (
        SELECT source_row_number FROM rejection WHERE source_table = 'vehicle')
),
condition_row AS (
    SELECT 'atmospheric_cond' AS source_table, source_row_number, accident_no,
        atmosph_cond AS code, atmosph_cond_seq AS sequence_text, atmosph_cond_desc AS description
    FROM atmospheric_cond
    UNION ALL
    SELECT 'road_surface_cond', source_row_number, accident_no, surface_cond, surface_cond_seq,
        surface_cond_desc
    FROM road_surface_cond
    UNION ALL
    SELECT 'sub_dca', source_row_number, accident_no, sub_dca_code, sub_dca_seq, sub_dca_code_desc
    FROM sub_dca
),
kept_condition AS (FROM condition_row ANTI JOIN rejection USING (source_table, source_row_number)),
combination AS (
    SELECT source_table, accident_no, string_agg(description, ' + ' ORDER BY description) AS text,
        count(description)::INT AS parts
    FROM kept_condition
    GROUP BY ALL
),
described_crash AS (
    SELECT
        c.*, w.text AS weather_desc, w.parts AS weather_parts,
        s.text AS surface_desc, s.parts AS surface_parts,
        CASE WHEN w.text IS NULL OR contains(w.text, 'Not known') THEN 'Not known'
            WHEN contains(w.text, 'Snowing') THEN 'Snow'
            WHEN contains(w.text, 'Fog') THEN 'Fog'
            WHEN contains(w.text, 'Raining') THEN 'Rain'
            WHEN contains(w.text, 'Strong winds') THEN 'Strong winds'
            WHEN regexp_matches(w.text, 'Smoke|Dust') THEN 'Smoke or dust'
            WHEN contains(w.text, 'Clear') THEN 'Clear' ELSE 'Other' END AS weather,
        CASE WHEN s.text IS NULL OR contains(s.text, 'Unk.') THEN 'Not known'
            WHEN regexp_matches(s.text, 'Icy|Snowy') THEN 'Icy or snowy'
            WHEN regexp_matches(s.text, 'Wet|Muddy') THEN 'Wet or muddy'
            WHEN contains(s.text, 'Dry') THEN 'Dry' ELSE 'Other' END AS surface
    FROM valid_crash AS c
    LEFT JOIN combination AS w
        ON w.accident_no = c.accident_no AND w.source_table = 'atmospheric_cond'
    LEFT JOIN combination AS s
        ON s.accident_no = c.accident_no AND s.source_table = 'road_surface_cond'
),
node_row AS (
    SELECT n.*, try_cast(regexp_extract(n.node_id, '^-?\d{1,18}$') AS BIGINT) AS node_number
    FROM accident_node AS n SEMI JOIN valid_crash USING (accident_no)
    QUALIFY row_number() OVER (PARTITION BY node_number ORDER BY n.source_row_number) = 1
),
road_row AS (
    SELECT r.*, try_cast(regexp_extract(r.node_id, '^-?\d{1,18}$') AS BIGINT) AS node_number
    FROM accident_location AS r SEMI JOIN valid_crash USING (accident_no)
    QUALIFY row_number() OVER (PARTITION BY node_number ORDER BY r.source_row_number) = 1
),
extract_row AS (
    SELECT x.*, c.node_number
    FROM crash_lite AS x JOIN valid_crash AS c USING (accident_no)
    QUALIFY row_number() OVER (
        PARTITION BY c.node_number ORDER BY x.latitude IS NULL, x.source_row_number) = 1
),
offered_position AS (
    SELECT
        place.node_id,
        CASE WHEN n.latitude IS NOT NULL THEN ['node', n.latitude, n.longitude]
            WHEN x.latitude IS NOT NULL THEN ['lite', x.latitude, x.longitude] END AS offer,
        (try_cast(regexp_extract(offer[2], '^-?\d+(\.\d+)?$') AS DECIMAL(38, 30))
            BETWEEN -39.3 AND -33.9
        AND try_cast(regexp_extract(offer[3], '^-?\d+(\.\d+)?$') AS DECIMAL(38, 30))
            BETWEEN 140.9 AND 150.1) IS TRUE AS has_coordinates
    FROM (SELECT DISTINCT node_id FROM valid_crash WHERE node_id IS NOT NULL) AS place
    LEFT JOIN node_row AS n ON n.node_number = place.node_id
    LEFT JOIN extract_row AS x ON x.node_number = place.node_id
),
location AS (
    SELECT
        p.*, n.node_type, n.amg_x, n.amg_y, n.postcode_crash AS postcode,
        r.road_route_1, r.road_name, r.road_type, r.road_name_int, r.road_type_int,
        CASE WHEN has_coordinates THEN try_cast(offer[2] AS DOUBLE) END AS latitude,
        CASE WHEN has_coordinates THEN try_cast(offer[3] AS DOUBLE) END AS longitude,
        coalesce(n.lga_name, x.lga_name) AS recorded_lga,
        x.dtp_region AS recorded_region,
        coalesce(recorded_lga, 'Unknown') AS lga_name,
        coalesce(x.dtp_region, 'Unknown') AS dtp_region,
        coalesce(r.road_name || ' ' || r.road_type, r.road_name, r.road_type) AS road,
        coalesce(r.road_name_int || ' ' || r.road_type_int, r.road_name_int, r.road_type_int)
            AS crossing,
        if(r.road_name IS NULL, printf('Unnamed road (node %d)', p.node_id),
            if(r.road_name_int IS NULL, road, road || ' / ' || crossing)) AS location_label,
        coalesce(MAP {'I': 'Intersection', 'N': 'Non-intersection', 'O': 'Other'}[n.node_type],
            'Unknown') AS node_type_desc
    FROM offered_position AS p
    LEFT JOIN node_row AS n ON n.node_number = p.node_id
    LEFT JOIN extract_row AS x ON x.node_number = p.node_id
    LEFT JOIN road_row AS r ON r.node_number = p.node_id
),
placed_crash AS (
    SELECT
        c.*, coalesce(l.lga_name, 'Unknown') AS lga_name,
        coalesce(l.dtp_region, 'Unknown') AS dtp_region,
        if(l.lga_name = 'DUNMARROW', 'TELLA-MIR', coalesce(l.lga_name, 'Unknown')) AS current_lga
    FROM valid_crash AS c LEFT JOIN location AS l USING (node_id)
),
area_report AS (
    SELECT DISTINCT current_lga AS lga_name, y.year AS report_year
    FROM placed_crash JOIN complete_year AS y ON y.year > 2012
    WHERE current_lga <> 'Unknown' AND NOT starts_with(current_lga, '(')
),
vehicle_kind AS (
    SELECT
        vehicle_type, min(vehicle_type_desc) AS description,
        CASE WHEN vehicle_type SIMILAR TO '01|02|03' THEN 'Light passenger vehicle'
            WHEN vehicle_type SIMILAR TO '04|05|71' THEN 'Light commercial vehicle'
            WHEN vehicle_type SIMILAR TO '06|07|60|61|62|63|72' THEN 'Heavy vehicle'
            WHEN vehicle_type SIMILAR TO '08|09' THEN 'Bus'
            WHEN vehicle_type SIMILAR TO '10|11|12' THEN 'Motorcycle'
            WHEN vehicle_type = '13' THEN 'Bicycle'
            WHEN vehicle_type = '21' THEN 'Electric device'
            WHEN vehicle_type SIMILAR TO '15|16' THEN 'Tram / train'
            WHEN vehicle_type SIMILAR TO '18|99' THEN 'Unknown' ELSE 'Other' END AS category
    FROM vehicle
    WHERE vehicle_type IS NOT NULL
    GROUP BY vehicle_type
),
involved_vehicle AS (
    SELECT
        v.*, c.crash_date, c.year, c.node_id, c.severity_code, c.is_fatal, c.is_ksi,
        coalesce(k.category, 'Unknown') AS vehicle_category,
        try_cast(regexp_extract(total_no_occupants, '^\d{1,9}$') AS INT) AS occupants,
        try_cast(regexp_extract(vehicle_year_manuf, '^\d{4}$') AS INT) AS stated_year,
        CASE WHEN stated_year BETWEEN 1901 AND 2026 THEN stated_year END AS year_manufactured
    FROM kept_vehicle AS v
    JOIN valid_crash AS c USING (accident_no)
    LEFT JOIN vehicle_kind AS k USING (vehicle_type)
),
involved_person AS (
    SELECT
        p.*, c.crash_date, c.year, c.node_id, c.severity_code,
        v.vehicle_id AS own_vehicle, v.vehicle_type,
        try_cast(regexp_extract(inj_level, '^\d{1,9}$') AS INT) AS injury,
        (injury = 1) IS TRUE AS is_killed,
        (injury IN (1, 2)) IS TRUE AS is_harmed,
        coalesce(v.vehicle_category,
            if(road_user_type_desc = 'Pedestrians', 'Not applicable', 'Unknown')) AS vehicle_category,
        coalesce(try_cast(regexp_extract(age_group, '^(\d{1,9})(\D|$)', 1) AS INT), 998) AS age_sort,
        coalesce(MAP {'M': 'Male', 'F': 'Female', 'U': 'Unknown'}[sex], 'Not recorded') AS sex_desc,
        MAP {'Y': true, 'N': false}[taken_hospital] AS taken_to_hospital,
        p.vehicle_id IS NOT NULL AND v.vehicle_id IS NULL AS lost_vehicle,
        road_user_type_desc IS NOT NULL AND if(road_user_type_desc = 'Pedestrians',
            p.vehicle_id IS NOT NULL, p.vehicle_id IS NULL) AS implausible_vehicle
    FROM kept_person AS p
    JOIN valid_crash AS c USING (accident_no)
    LEFT JOIN involved_vehicle AS v ON v.accident_no = p.accident_no AND v.vehicle_id = p.vehicle_id
),
flagged_crash AS (
    SELECT
        accident_no,
        count(*) FILTER (source_table = 'person') AS person_rows,
        count(*) FILTER (source_table = 'vehicle') AS vehicle_rows,
        [flag FOR flag IN [
            if(accident_time = '00:00:00', 'DQ04', NULL),
            if(node_number < 1, 'DQ29', NULL),
            if(vehicles = 0, 'DQ08', NULL),
            if(CASE severity_code WHEN 1 THEN killed WHEN 2 THEN seriously_hurt END = 0, 'DQ09', NULL),
            if(person_rows * vehicle_rows * count(*) FILTER (source_table = 'atmospheric_cond') = 0,
                'DQ17', NULL),
            if(count(*) FILTER (source_table = 'sub_dca') = 0, 'DQ18', NULL),
            if(nullif(person_rows, 0) <> persons OR nullif(vehicle_rows, 0) <> vehicles, 'DQ21', NULL)
        ] IF flag IS NOT NULL] AS dq_flags
    FROM valid_crash LEFT JOIN child_row USING (accident_no)
    GROUP BY accident_no, accident_time, node_number, vehicles, severity_code, killed,
        seriously_hurt, persons
),
coded_value (lookup, text, description) AS (
    SELECT 'accident_type', accident_type, accident_type_desc FROM accident
    UNION SELECT 'dca_code', dca_code, dca_desc FROM accident
    UNION SELECT 'road_geometry', road_geometry, road_geometry_desc FROM accident
    UNION SELECT 'severity', a.severity, x.severity
        FROM accident AS a LEFT JOIN crash_lite AS x USING (accident_no)
    UNION SELECT 'light_condition', a.light_condition, x.light_condition
        FROM accident AS a LEFT JOIN crash_lite AS x USING (accident_no)
    UNION SELECT 'atmosph_cond', atmosph_cond, atmosph_cond_desc FROM atmospheric_cond
    UNION SELECT 'surface_cond', surface_cond, surface_cond_desc FROM road_surface_cond
    UNION SELECT 'sub_dca_code', sub_dca_code, sub_dca_code_desc FROM sub_dca
    UNION SELECT 'vehicle_type', vehicle_type, vehicle_type_desc FROM vehicle
    UNION SELECT 'road_user_type', road_user_type, road_user_type_desc FROM person
    UNION SELECT 'inj_level', inj_level, inj_level_desc FROM person
),
code_lookup AS (
    SELECT
        lookup,
        if(lookup IN ('vehicle_type', 'sub_dca_code'), text,
            try_cast(regexp_extract(text, '^\d{1,9}$') AS INT)::VARCHAR) AS code,
        min(description) AS description,
        count(DISTINCT description) AS descriptions
    FROM coded_value
    WHERE code IS NOT NULL
    GROUP BY ALL
),
raw_position AS (
    SELECT
        *,
        nullif(regexp_extract(latitude, '^-?\d+(\.\d+)?$'), '') AS north,
        nullif(regexp_extract(longitude, '^-?\d+(\.\d+)?$'), '') AS east,
        (try_cast(north AS DECIMAL(38, 30)) BETWEEN -39.3 AND -33.9
            AND try_cast(east AS DECIMAL(38, 30)) BETWEEN 140.9 AND 150.1) IS TRUE AS in_box,
        NOT in_box AND (latitude IS NOT NULL OR longitude IS NOT NULL) AS is_invalid
    FROM (
        SELECT 'accident_node' AS table_name, latitude, longitude FROM accident_node
        UNION ALL SELECT 'crash_lite', latitude, longitude FROM crash_lite
    )
),
constrained_row (check_name, violates, is_kept) AS (
    SELECT 'one_location_row', count(accident_no) OVER (PARTITION BY accident_no) > 1,
        accident_no IN (SELECT accident_no FROM valid_crash) FROM accident_location
    UNION ALL
    SELECT 'one_lite_row', count(accident_no) OVER (PARTITION BY accident_no) > 1,
        accident_no IN (SELECT accident_no FROM valid_crash) FROM crash_lite
    UNION ALL
    SELECT 'crash_codes', list_count([accident_type_code, movement_code, light_condition_code,
        road_geometry_code, severity_code]) < 5, is_sound AND copies = 1 FROM read_crash
    UNION ALL
    SELECT 'crash_speed_zone', regexp_full_match(speed_zone, '\d{3}') IS NOT TRUE,
        is_sound AND copies = 1 FROM read_crash
    UNION ALL
    SELECT 'person_codes', (regexp_full_match(inj_level, '\d{1,9}')
        AND regexp_full_match(road_user_type, '\d{1,9}') AND age_group IS NOT NULL) IS NOT TRUE,
        source_row_number IN (SELECT source_row_number FROM kept_person) FROM person
    UNION ALL
    SELECT 'person_sex', sex NOT IN ('M', 'F', 'U'),
        source_row_number IN (SELECT source_row_number FROM kept_person) FROM person
    UNION ALL
    SELECT 'vehicle_type', vehicle_type IS NULL,
        source_row_number IN (SELECT source_row_number FROM kept_vehicle) FROM vehicle
    UNION ALL
    SELECT 'node_type', node_type NOT IN ('I', 'N', 'O'), source_row_number IN (
        SELECT source_row_number FROM node_row WHERE node_number IN (SELECT node_id FROM location)
    ) FROM accident_node
    UNION ALL
    SELECT 'node_postcode', NOT regexp_full_match(postcode_crash, '\d{4}'), source_row_number IN (
        SELECT source_row_number FROM node_row WHERE node_number IN (SELECT node_id FROM location)
    ) FROM accident_node
    UNION ALL
    SELECT 'lookup_description', descriptions <> 1, true FROM code_lookup
),
core_count (source_table, core_table, core_rows) AS (
    SELECT 'accident', 'crash', count(*) FROM valid_crash
    UNION ALL SELECT 'accident_node', 'node', count(*) FROM location
    UNION ALL SELECT 'person', 'person', count(*) FROM kept_person
    UNION ALL SELECT 'vehicle', 'vehicle', count(*) FROM kept_vehicle
    UNION ALL
    SELECT source_table, 'crash_' || source_table, count(accident_no)
    FROM (VALUES ('atmospheric_cond'), ('sub_dca')) AS listed (source_table)
    LEFT JOIN kept_condition USING (source_table)
    GROUP BY source_table
    UNION ALL
    SELECT 'road_surface_cond', 'crash_surface_cond', count(*)
    FROM kept_condition WHERE source_table = 'road_surface_cond'
),
raw_row (table_name, source_row_number, accident_no, cells) AS (
    SELECT 'accident', #1, #2, [*COLUMNS(* EXCLUDE source_row_number)] FROM accident
    UNION ALL SELECT 'accident_event', #1, #2, [*COLUMNS(* EXCLUDE source_row_number)]
        FROM accident_event
    UNION ALL SELECT 'accident_location', #1, #2, [*COLUMNS(* EXCLUDE source_row_number)]
        FROM accident_location
    UNION ALL SELECT 'accident_node', #1, #2, [*COLUMNS(* EXCLUDE source_row_number)]
        FROM accident_node
    UNION ALL SELECT 'atmospheric_cond', #1, #2, [*COLUMNS(* EXCLUDE source_row_number)]
        FROM atmospheric_cond
    UNION ALL SELECT 'road_surface_cond', #1, #2, [*COLUMNS(* EXCLUDE source_row_number)]
        FROM road_surface_cond
    UNION ALL SELECT 'sub_dca', #1, #2, [*COLUMNS(* EXCLUDE source_row_number)] FROM sub_dca
    UNION ALL SELECT 'person', #1, #2, [*COLUMNS(* EXCLUDE source_row_number)] FROM person
    UNION ALL SELECT 'vehicle', #1, #2, [*COLUMNS(* EXCLUDE source_row_number)] FROM vehicle
    UNION ALL SELECT 'crash_lite', #1, #2, [*COLUMNS(* EXCLUDE source_row_number)] FROM crash_lite
),
raw_column AS (
    SELECT DISTINCT table_name::VARCHAR AS table_name, column_name::VARCHAR AS column_name,
        ordinal_position - 1 AS place
    FROM information_schema.columns
    WHERE ordinal_position > 1 AND table_name IN (
        'accident', 'accident_event', 'accident_location', 'accident_node', 'atmospheric_cond',
        'road_surface_cond', 'sub_dca', 'person', 'vehicle', 'crash_lite')
),
raw_table AS (
    SELECT table_name, count(source_row_number) AS row_count, count(DISTINCT cells) AS distinct_rows
    FROM (SELECT DISTINCT table_name FROM raw_column) LEFT JOIN raw_row USING (table_name)
    GROUP BY table_name
),
raw_cell AS (
    SELECT table_name, column_name, source_row_number, accident_no, cells[place] AS value
    FROM raw_column LEFT JOIN raw_row USING (table_name)
)
