WITH rejects AS (
    SELECT CAST(rejected_at AS date) AS load_day, reject_reason
    FROM reject_archive
    WHERE rejected_at IS NOT NULL AND reject_reason IS NOT NULL
), grid AS (
    SELECT load_day, count(*) AS day_total, unnest((SELECT list(DISTINCT reject_reason) FROM rejects)) AS reject_reason
    FROM rejects
    GROUP BY load_day
), counts AS (
    SELECT load_day, reject_reason, day_total, count(rejects.load_day) AS cnt
    FROM grid LEFT JOIN rejects USING (load_day, reject_reason)
    GROUP BY ALL
)
SELECT load_day,
       reject_reason,
       cnt,
       CAST((20000 * cnt + day_total) // (2 * day_total) * 0.01 AS decimal(5, 2)) AS share_pct,
       cnt - lag(cnt) OVER (PARTITION BY reject_reason ORDER BY load_day) AS cnt_change
FROM counts
