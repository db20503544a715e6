-- Submissions that neither a placement nor an end of the task answered within 300 seconds.
WITH ev AS (
  SELECT job_id, task_index, time_us, event_type FROM task_events
  WHERE time_us <> 9223372036854775807 AND event_type BETWEEN 0 AND 8
), s AS (
  SELECT DISTINCT job_id, task_index, time_us AS submit_us FROM ev WHERE event_type = 0 AND time_us > 0
), answered AS (
  SELECT s.job_id, s.task_index, s.submit_us, min(e.time_us) AS answered_us
  FROM s LEFT JOIN ev e
    ON e.job_id IS NOT DISTINCT FROM s.job_id AND e.task_index IS NOT DISTINCT FROM s.task_index
   AND (e.event_type = 1 AND e.time_us >= s.submit_us OR e.event_type BETWEEN 2 AND 6 AND e.time_us > s.submit_us)
  GROUP BY ALL
)
SELECT job_id, task_index, submit_us, answered_us FROM answered
WHERE (answered_us IS NULL OR answered_us - submit_us > 300000000)
  AND (SELECT max(time_us) FROM ev) - submit_us >= 300000000
