-- Core-seconds by class and priority with class subtotals and a grand total.
WITH u AS (
  SELECT job_id, task_index, sum(mean_cpu * (end_us - start_us) / 1000000.0) AS cs
  FROM (SELECT DISTINCT * FROM task_usage) WHERE start_us < end_us GROUP BY job_id, task_index
), f AS (
  SELECT job_id, task_index,
         arg_min(scheduling_class, (time_us, scheduling_class, priority)) AS scheduling_class,
         arg_min(priority, (time_us, scheduling_class, priority)) AS priority
  FROM task_events GROUP BY job_id, task_index
), t AS (SELECT u.cs, f.scheduling_class, f.priority FROM u LEFT JOIN f USING (job_id, task_index))
SELECT 'detail' AS level, scheduling_class, priority, count(*) AS tasks, sum(cs) AS core_seconds FROM t GROUP BY 2, 3
UNION ALL
SELECT 'class', scheduling_class, NULL, count(*), sum(cs) FROM t GROUP BY 2
UNION ALL
SELECT 'all', NULL, NULL, count(*), sum(cs) FROM t
