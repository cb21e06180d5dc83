SELECT employee_id, count(*) AS cnt FROM employees_staged GROUP BY ALL HAVING cnt > 1
