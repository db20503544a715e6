-- Bounded repeatable per-task CPU-versus-memory points, by smallest key digest.
WITH r AS (
  SELECT job_id, task_index, avg(cpu_request) AS avg_cpu_request, avg(ram_request) AS avg_ram_request
  FROM task_events WHERE cpu_request IS NOT NULL AND ram_request IS NOT NULL GROUP BY job_id, task_index
), u AS (
  SELECT job_id, task_index, avg(mean_cpu) AS avg_mean_cpu, avg(assigned_mem) AS avg_assigned_mem,
         avg(max_cpu) AS avg_max_cpu, avg(max_mem) AS avg_max_mem
  FROM task_usage GROUP BY job_id, task_index
), rvu AS (SELECT * FROM r JOIN u USING (job_id, task_index))
(SELECT 'mean' AS series, job_id, task_index, CAST(avg_mean_cpu AS DOUBLE) AS x, CAST(avg_assigned_mem AS DOUBLE) AS y FROM u WHERE avg_mean_cpu IS NOT NULL AND avg_assigned_mem IS NOT NULL ORDER BY md5(CAST(job_id AS VARCHAR) || ':' || CAST(task_index AS VARCHAR)), job_id, task_index LIMIT 1000)
UNION ALL
(SELECT 'max' AS series, job_id, task_index, CAST(avg_max_cpu AS DOUBLE) AS x, CAST(avg_max_mem AS DOUBLE) AS y FROM u WHERE avg_max_cpu IS NOT NULL AND avg_max_mem IS NOT NULL ORDER BY md5(CAST(job_id AS VARCHAR) || ':' || CAST(task_index AS VARCHAR)), job_id, task_index LIMIT 1000)
