-- Outcomes of recurring jobs sharing a logical name.
WITH ev AS (
  SELECT DISTINCT * FROM job_events
  WHERE time_us <> 9223372036854775807 AND event_type BETWEEN 0 AND 8 AND job_id IS NOT NULL
), fs AS (
  SELECT job_id, arg_min(scheduling_class, (time_us, scheduling_class)) AS scheduling_class,
         min(time_us) FILTER (WHERE event_type = 0) AS submit_us,
         arg_max(time_us, (time_us, event_type)) FILTER (WHERE event_type IN (0, 2, 3, 4, 5, 6)) AS last_us,
         arg_max(event_type, (time_us, event_type)) FILTER (WHERE event_type IN (0, 2, 3, 4, 5, 6)) AS last_type
  FROM ev GROUP BY job_id
), jfs AS (
  SELECT job_id, scheduling_class, submit_us,
         CASE WHEN last_type BETWEEN 2 AND 6 THEN last_us END AS final_us,
         CASE WHEN last_type BETWEEN 2 AND 6 THEN last_type END AS final_type
  FROM fs
), names AS (SELECT job_id, min(logical_job_name) AS logical_job_name FROM job_events WHERE job_id IS NOT NULL AND logical_job_name IS NOT NULL GROUP BY job_id)
SELECT n.logical_job_name, count(*) AS jobs,
       CAST(count(*) FILTER (WHERE final_type = 4) AS BIGINT) AS finished_jobs,
       CAST(count(*) FILTER (WHERE final_type = 3) AS BIGINT) AS failed_jobs,
       CAST(count(*) FILTER (WHERE final_type = 5) AS BIGINT) AS killed_jobs,
       CAST(count(*) FILTER (WHERE final_type IS NULL) AS BIGINT) AS open_jobs,
       count(*) FILTER (WHERE final_type = 4) / count(*) AS finish_rate,
       min(submit_us) AS first_submit_us, max(submit_us) AS last_submit_us
FROM names n LEFT JOIN jfs USING (job_id) GROUP BY n.logical_job_name HAVING count(*) >= 2
