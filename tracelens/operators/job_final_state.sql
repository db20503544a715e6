-- Per job: submission and ending.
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
)
SELECT * FROM jfs
