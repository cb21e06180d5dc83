SELECT min(reject_id) AS first_reject_id,
       raw_data,
       count(DISTINCT CAST(rejected_at AS date)) AS load_days,
       count(*) AS rejections,
       CAST(min(rejected_at) AS date) AS first_day,
       CAST(max(rejected_at) AS date) AS last_day,
       last(reject_reason ORDER BY rejected_at, reject_id) AS last_reason
FROM reject_archive
WHERE raw_data IS NOT NULL AND rejected_at IS NOT NULL
GROUP BY raw_data
HAVING load_days > 1
