-- Share of jobs and of multi-task jobs spread over several machines.
WITH s AS (
  SELECT job_id, count(DISTINCT task_index) AS tasks, count(DISTINCT machine_id) AS machines,
         count(DISTINCT machine_id) + max(CASE WHEN machine_id IS NULL THEN 1 ELSE 0 END) AS mu
  FROM task_events WHERE job_id IS NOT NULL GROUP BY job_id
), c AS (
  SELECT count(*) AS jobs,
         CAST(count(*) FILTER (WHERE tasks > 1) AS BIGINT) AS multi_task_jobs,
         CAST(count(*) FILTER (WHERE tasks > 1 AND machines > 1) AS BIGINT) AS spread_jobs,
         CAST(count(*) FILTER (WHERE tasks > 1 AND mu > 1) AS BIGINT) AS spread_jobs_incl_unplaced
  FROM s
)
SELECT jobs, multi_task_jobs, spread_jobs, spread_jobs_incl_unplaced,
       CASE WHEN jobs > 0 THEN 100.0 * spread_jobs / jobs END AS pct_of_jobs,
       CASE WHEN multi_task_jobs > 0 THEN 100.0 * spread_jobs / multi_task_jobs END AS pct_of_multi_task,
       CASE WHEN jobs > 0 THEN 100.0 * spread_jobs_incl_unplaced / jobs END AS pct_of_jobs_incl_unplaced,
       CASE WHEN multi_task_jobs > 0 THEN 100.0 * spread_jobs_incl_unplaced / multi_task_jobs END AS pct_of_multi_task_incl_unplaced
FROM c
