WITH export_files AS (FROM file_deliveries), records AS {{ csv_records }}, employees_raw AS (
    SELECT row_number() OVER (ORDER BY file_id, record_no) AS row_no, * FROM {{ read_csv_exports }}
)
SELECT body.file_id,
       body.record_no,
       coalesce(array_to_string([body.fields[i] FOR i IN range(1, len(header.fields) + 1)
                                 IF body.fields[i] <> '' AND NOT starts_with(header.fields[i], '_')], '|'), '')
           AS raw_data,
       outcome AS reject_reason
FROM {{ judged_records }}
JOIN records AS body USING (file_id, record_no)
JOIN records AS header ON header.file_id = body.file_id AND header.record_no = 0
WHERE outcome NOT IN ('clean', 'undecided')
