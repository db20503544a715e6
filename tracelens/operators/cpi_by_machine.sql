-- Per machine: CPI and MAI means and tasks measured.
SELECT machine_id, count(*) FILTER (WHERE cpi IS NOT NULL) AS rows_with_cpi, avg(cpi) AS avg_cpi, avg(mai) AS avg_mai,
       count(DISTINCT CASE WHEN cpi IS NOT NULL THEN (job_id, task_index) END) AS tasks
FROM (SELECT DISTINCT * FROM task_usage) GROUP BY machine_id HAVING count(*) FILTER (WHERE cpi IS NOT NULL) > 0
