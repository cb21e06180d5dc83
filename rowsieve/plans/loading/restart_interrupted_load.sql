SELECT outcome, count(*) AS row_count FROM {{ judged_records }} WHERE outcome <> 'undecided' GROUP BY outcome
