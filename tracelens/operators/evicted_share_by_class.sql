-- Per class, the share of jobs and of tasks ever evicted.
WITH j AS (
  SELECT scheduling_class, count(*) AS jobs, count(*) FILTER (WHERE e) AS evicted_jobs
  FROM (SELECT scheduling_class, job_id, bool_or(event_type = 2) AS e FROM job_events
        WHERE job_id IS NOT NULL GROUP BY scheduling_class, job_id) GROUP BY scheduling_class
), t AS (
  SELECT scheduling_class, count(*) AS tasks, count(*) FILTER (WHERE e) AS evicted_tasks
  FROM (SELECT scheduling_class, job_id, task_index, bool_or(event_type = 2) AS e FROM task_events
        WHERE job_id IS NOT NULL AND task_index IS NOT NULL GROUP BY scheduling_class, job_id, task_index)
  GROUP BY scheduling_class
)
SELECT coalesce(j.scheduling_class, t.scheduling_class) AS scheduling_class,
       CAST(coalesce(jobs, 0) AS BIGINT) AS jobs, CAST(coalesce(evicted_jobs, 0) AS BIGINT) AS evicted_jobs,
       CASE WHEN coalesce(jobs, 0) > 0 THEN evicted_jobs / jobs END AS job_share,
       CAST(coalesce(tasks, 0) AS BIGINT) AS tasks, CAST(coalesce(evicted_tasks, 0) AS BIGINT) AS evicted_tasks,
       CASE WHEN coalesce(tasks, 0) > 0 THEN evicted_tasks / tasks END AS task_share
FROM j FULL OUTER JOIN t ON j.scheduling_class IS NOT DISTINCT FROM t.scheduling_class
