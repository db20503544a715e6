-- Tasks ever evicted, failed, killed or lost.
WITH t AS (
  SELECT job_id, task_index, bool_or(event_type IN (2, 3, 5, 6)) AS d
  FROM task_events WHERE job_id IS NOT NULL AND task_index IS NOT NULL GROUP BY job_id, task_index
)
SELECT count(*) AS tasks, CAST(count(*) FILTER (WHERE d) AS BIGINT) AS disrupted_tasks,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE d) / count(*) END AS disrupted_pct
FROM t
