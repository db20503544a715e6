-- Core-seconds per user (task user = smallest user name of its events).
WITH u AS (
  SELECT job_id, task_index, sum(mean_cpu * (end_us - start_us) / 1000000.0) AS cs
  FROM (SELECT DISTINCT * FROM task_usage) WHERE start_us < end_us AND mean_cpu IS NOT NULL
  GROUP BY job_id, task_index
), users AS (
  SELECT job_id, task_index, min(user_name COLLATE "C") AS user_name FROM task_events GROUP BY job_id, task_index
), per AS (
  SELECT users.user_name, count(*) AS tasks, sum(cs) AS core_seconds
  FROM u LEFT JOIN users USING (job_id, task_index) GROUP BY users.user_name
)
SELECT user_name, tasks, core_seconds,
       CASE WHEN (SELECT sum(cs) FROM u) <> 0 THEN core_seconds / (SELECT sum(cs) FROM u) END AS share
FROM per
