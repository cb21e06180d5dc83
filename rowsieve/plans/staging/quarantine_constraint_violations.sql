SELECT stage_id, check_name, column_name, batch_id FROM {{ staged_breaches }}
