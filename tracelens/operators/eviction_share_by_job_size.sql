-- Share of tasks ever evicted by job size bucket.
WITH t AS (
  SELECT job_id, task_index, bool_or(event_type = 2) AS e FROM task_events
  WHERE job_id IS NOT NULL AND task_index IS NOT NULL GROUP BY job_id, task_index
), j AS (SELECT job_id, count(*) AS tasks, count(*) FILTER (WHERE e) AS ev FROM t GROUP BY job_id),
b AS (
  SELECT *, CASE WHEN tasks < 2 THEN '1' WHEN tasks < 11 THEN '2-10' WHEN tasks < 101 THEN '11-100'
                 WHEN tasks < 1001 THEN '101-1000' ELSE 'over 1000' END AS job_size,
            CASE WHEN tasks < 2 THEN 1 WHEN tasks < 11 THEN 2 WHEN tasks < 101 THEN 11
                 WHEN tasks < 1001 THEN 101 ELSE 1001 END AS min_tasks
  FROM j
)
SELECT job_size, CAST(min_tasks AS INTEGER) AS min_tasks, count(*) AS jobs, CAST(sum(tasks) AS BIGINT) AS tasks,
       CAST(sum(ev) AS BIGINT) AS evicted_tasks, CAST(count(*) FILTER (WHERE ev > 0) AS BIGINT) AS jobs_with_eviction,
       sum(ev) / sum(tasks) AS evicted_task_share
FROM b GROUP BY job_size, min_tasks
