SELECT file_id, min(file_id) OVER (PARTITION BY content) AS first_file_id, records
FROM export_files JOIN {{ audit_csv_files }} USING (file_id)
WHERE records > 0
QUALIFY file_id > first_file_id
