-- Per priority: event rows, evictions, tasks and tasks ever evicted.
WITH r AS (
  SELECT priority, count(*) AS events, count(*) FILTER (WHERE event_type = 2) AS evictions
  FROM task_events GROUP BY priority
), t AS (
  SELECT priority, count(*) AS tasks, count(*) FILTER (WHERE e) AS evicted_tasks
  FROM (SELECT priority, job_id, task_index, bool_or(event_type = 2) AS e FROM task_events
        WHERE job_id IS NOT NULL AND task_index IS NOT NULL GROUP BY priority, job_id, task_index)
  GROUP BY priority
)
SELECT r.priority, r.events, CAST(r.evictions AS BIGINT) AS evictions,
       CAST(coalesce(t.tasks, 0) AS BIGINT) AS tasks, CAST(coalesce(t.evicted_tasks, 0) AS BIGINT) AS evicted_tasks,
       CASE WHEN coalesce(t.tasks, 0) > 0 THEN t.evicted_tasks / t.tasks END AS task_eviction_rate,
       CASE WHEN r.events > 0 THEN r.evictions / r.events END AS event_eviction_rate
FROM r LEFT JOIN t ON r.priority IS NOT DISTINCT FROM t.priority
