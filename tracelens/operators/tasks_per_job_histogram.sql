-- Jobs per number of distinct tasks.
SELECT CAST(n AS BIGINT) AS tasks_per_job, count(*) AS jobs
FROM (SELECT job_id, count(DISTINCT task_index) AS n FROM task_events WHERE job_id IS NOT NULL GROUP BY job_id)
GROUP BY n
