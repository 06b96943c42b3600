SELECT
    file_id, file_name, url, strlen(content) AS bytes, sha256(content) AS sha256,
    CASE WHEN lag(file_id) OVER earlier IS NULL THEN 'new'
        WHEN listed_bytes = lag(strlen(content)) OVER earlier THEN 'skipped'
        ELSE 'replaced' END AS status,
    content <> lag(content) OVER earlier AS content_changed
FROM (SELECT DISTINCT * FROM landing_file)
WINDOW earlier AS (PARTITION BY url ORDER BY downloaded_at, file_id)
