SELECT source_table, accident_no, code,
    try_cast(regexp_extract(sequence_text, '^\d{1,9}$') AS INT) AS sequence_no
FROM kept_condition
