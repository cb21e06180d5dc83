-- The unquoted fields of every record in the archived files. The header is record 0.
WITH files AS (
    SELECT file_id, regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+') AS records FROM export_files
), records AS (
    SELECT file_id, generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS record FROM files
)
SELECT file_id,
       record_no,
       [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
FROM records
