WITH checked AS (
    SELECT employee_id,
           unnest([CASE WHEN hire_date > DATE '2026-01-01' THEN 'future_hire' END,
                   CASE WHEN age < 18 THEN 'too_young' END,
                   CASE WHEN age > 80 THEN 'too_old' END,
                   CASE WHEN hire_date < birth_date THEN 'hired_before_birth' END]) AS problem,
           hire_date, birth_date, age
    FROM {{ enriched_employees }}
)
SELECT * FROM checked WHERE problem IS NOT NULL
