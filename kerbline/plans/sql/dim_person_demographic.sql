SELECT DISTINCT
    dense_rank() OVER (ORDER BY age_sort, sex NULLS LAST, age_group)::INT AS person_demographic_key,
    age_group, age_sort AS age_group_sort, sex AS sex_code, sex_desc
FROM involved_person
WHERE age_group IS NOT NULL
UNION ALL SELECT -1, 'Unknown', 999, NULL, 'Unknown'
