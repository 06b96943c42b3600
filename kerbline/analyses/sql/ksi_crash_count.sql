SELECT count(*) AS ksi_crashes FROM valid_crash WHERE is_ksi AND year <= 2024
