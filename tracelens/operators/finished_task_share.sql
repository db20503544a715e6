-- Tasks that finished, and finished without any disruption.
WITH t AS (
  SELECT job_id, task_index, bool_or(event_type = 4) AS f, bool_or(event_type IN (2, 3, 5, 6)) AS d
  FROM task_events WHERE job_id IS NOT NULL AND task_index IS NOT NULL GROUP BY job_id, task_index
)
SELECT count(*) AS tasks, CAST(count(*) FILTER (WHERE f) AS BIGINT) AS finished_tasks,
       CAST(count(*) FILTER (WHERE f AND NOT d) AS BIGINT) AS clean_finished_tasks,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE f AND NOT d) / count(*) END AS clean_finished_pct
FROM t
