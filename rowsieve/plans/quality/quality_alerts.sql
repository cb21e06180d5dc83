WITH employees_raw AS (FROM daily_exports), flagged AS (
    SELECT source_system,
           CAST(exported_at AS date) AS export_day,
           missing_critical OR invalid_email OR future_hire_date
           OR row_number() OVER (PARTITION BY source_system, export_day, employee_id ORDER BY row_no) > 1
           OR row_number() OVER (PARTITION BY source_system, export_day, lower(trim(email, ' ')) ORDER BY row_no) > 1
               AS is_rejected
    FROM {{ judged_records }}
), exports AS (
    SELECT source_system, export_day, count(*) AS records, count(*) FILTER (is_rejected) AS rejected,
           CAST((20000 * rejected + records) // (2 * records) * 0.01 AS decimal(5, 2)) AS reject_pct
    FROM flagged
    GROUP BY source_system, export_day
), compared AS (
    SELECT *,
           (SELECT quantile_disc(earlier.reject_pct, 0.5)
            FROM exports AS earlier
            WHERE earlier.source_system IS NOT DISTINCT FROM exports.source_system
              AND earlier.export_day < exports.export_day
            HAVING count(*) >= 3) AS usual_pct
    FROM exports
)
SELECT *, coalesce(records >= 20 AND reject_pct >= usual_pct + 25, false) AS alert FROM compared
