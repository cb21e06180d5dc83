SELECT stage_id,
       employee_id,
       CASE WHEN employee_id IS NULL OR first_name IS NULL OR last_name IS NULL OR email IS NULL OR hire_date IS NULL
            THEN 'incomplete'
            WHEN employee_id IN (SELECT employee_id FROM employees_stored)
              OR lower(trim(email, ' ')) IN (SELECT lower(trim(email, ' ')) FROM employees_stored)
            THEN 'already_stored'
            WHEN stage_id > min(stage_id) OVER (PARTITION BY employee_id)
              OR stage_id > min(stage_id) OVER (PARTITION BY lower(trim(email, ' ')))
            THEN 'repeated'
            ELSE 'inserted' END AS outcome
FROM employees_staged
