-- Unused requested CPU and memory per class.
WITH r AS (
  SELECT job_id, task_index, avg(cpu_request) AS avg_cpu_request, avg(ram_request) AS avg_ram_request
  FROM task_events WHERE cpu_request IS NOT NULL AND ram_request IS NOT NULL GROUP BY job_id, task_index
), u AS (
  SELECT job_id, task_index, avg(mean_cpu) AS avg_mean_cpu, avg(assigned_mem) AS avg_assigned_mem
  FROM task_usage GROUP BY job_id, task_index
), f AS (
  SELECT job_id, task_index, arg_min(scheduling_class, (time_us, scheduling_class, priority)) AS scheduling_class
  FROM task_events GROUP BY job_id, task_index
)
SELECT f.scheduling_class, count(*) AS tasks, avg(avg_cpu_request - avg_mean_cpu) AS cpu_slack,
       avg(avg_ram_request - avg_assigned_mem) AS ram_slack,
       CAST(count(*) FILTER (WHERE avg_mean_cpu > avg_cpu_request) AS BIGINT) AS over_cpu_tasks
FROM r JOIN u USING (job_id, task_index) LEFT JOIN f USING (job_id, task_index)
GROUP BY f.scheduling_class
