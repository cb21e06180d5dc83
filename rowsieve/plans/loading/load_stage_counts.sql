WITH counts AS (
    SELECT count(*) AS raw,
           count(*) FILTER (outcome = 'clean') AS clean,
           count(*) FILTER (outcome NOT IN ('clean', 'undecided')) AS rejected,
           count(*) FILTER (outcome = 'undecided') AS undecided
    FROM {{ judged_records }}
)
SELECT unnest(['raw', 'clean', 'rejected', 'undecided', 'written_clean', 'written_rejected']) AS stage,
       unnest([raw, clean, rejected, undecided, clean, rejected]) AS row_count
FROM counts
