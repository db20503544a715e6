-- Mean request beside mean use, per task present on both sides.
WITH r AS (
  SELECT job_id, task_index, avg(cpu_request) AS avg_cpu_request, avg(ram_request) AS avg_ram_request
  FROM task_events WHERE cpu_request IS NOT NULL AND ram_request IS NOT NULL GROUP BY job_id, task_index
), u AS (
  SELECT job_id, task_index, avg(mean_cpu) AS avg_mean_cpu, avg(assigned_mem) AS avg_assigned_mem,
         avg(max_cpu) AS avg_max_cpu, avg(max_mem) AS avg_max_mem
  FROM task_usage GROUP BY job_id, task_index
)
SELECT r.job_id, r.task_index, avg_cpu_request, avg_ram_request, avg_mean_cpu, avg_assigned_mem, avg_max_cpu, avg_max_mem
FROM r JOIN u ON r.job_id = u.job_id AND r.task_index = u.task_index
