-- Requests that cover 95% of the peaks of recurring jobs.
WITH names AS (
  SELECT job_id, min(logical_job_name) AS logical_job_name FROM job_events GROUP BY job_id
), peaks AS (
  SELECT job_id, task_index, max(max_cpu) AS cpu, max(max_mem) AS ram FROM task_usage GROUP BY job_id, task_index
), r AS (
  SELECT job_id, task_index, avg(cpu_request) AS avg_cpu, avg(ram_request) AS avg_ram
  FROM task_events WHERE cpu_request IS NOT NULL AND ram_request IS NOT NULL GROUP BY job_id, task_index
)
SELECT logical_job_name, count(DISTINCT job_id) AS jobs, count(*) AS tasks, avg(avg_cpu) AS requested_cpu,
       quantile_disc(cpu, 0.95) AS advised_cpu, avg(avg_ram) AS requested_ram, quantile_disc(ram, 0.95) AS advised_ram
FROM peaks JOIN names USING (job_id) LEFT JOIN r USING (job_id, task_index)
WHERE logical_job_name IS NOT NULL GROUP BY logical_job_name HAVING count(DISTINCT job_id) >= 2
