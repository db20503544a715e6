-- Least-squares growth of memory per attempt.
WITH ev AS (
  SELECT DISTINCT * FROM task_events
  WHERE time_us <> 9223372036854775807 AND event_type BETWEEN 0 AND 8
    AND job_id IS NOT NULL AND task_index IS NOT NULL
), o AS (
  SELECT *, sum(CASE WHEN event_type = 1 THEN 1 ELSE 0 END) OVER (
    PARTITION BY job_id, task_index
    ORDER BY time_us, event_type, machine_id NULLS FIRST, scheduling_class NULLS FIRST, priority NULLS FIRST,
             cpu_request NULLS FIRST, ram_request NULLS FIRST, disk_request NULLS FIRST, missing_info NULLS FIRST,
             user_name NULLS FIRST, different_machine NULLS FIRST
    ROWS UNBOUNDED PRECEDING) AS attempt
  FROM ev
), s AS (
  SELECT job_id, task_index, attempt, time_us AS schedule_us, machine_id, scheduling_class, cpu_request FROM o WHERE event_type = 1
), e AS (
  SELECT job_id, task_index, attempt,
         arg_min(time_us, (time_us, event_type)) AS end_us, arg_min(event_type, (time_us, event_type)) AS end_type
  FROM o WHERE event_type BETWEEN 2 AND 6 GROUP BY job_id, task_index, attempt
), sub AS (
  SELECT job_id, task_index, attempt + 1 AS attempt, max(time_us) AS submit_us
  FROM o WHERE event_type = 0 GROUP BY job_id, task_index, attempt
), att AS (
  SELECT s.job_id, s.task_index, CAST(s.attempt AS INTEGER) AS attempt, s.machine_id, s.scheduling_class,
         s.schedule_us, e.end_us, e.end_type, e.end_us - s.schedule_us AS runtime_us, s.cpu_request, sub.submit_us
  FROM s LEFT JOIN e USING (job_id, task_index, attempt) LEFT JOIN sub USING (job_id, task_index, attempt)
), u AS (
  SELECT DISTINCT * FROM task_usage WHERE start_us < end_us
), owned AS (
  SELECT u.*, a.attempt, a.scheduling_class, a.end_type
  FROM u LEFT JOIN (
    SELECT u.job_id, u.task_index, u.start_us, max(att.attempt) AS last
    FROM (SELECT DISTINCT job_id, task_index, start_us FROM u) u JOIN att USING (job_id, task_index)
    WHERE att.schedule_us <= u.start_us GROUP BY ALL
  ) l USING (job_id, task_index, start_us)
  LEFT JOIN att a ON a.job_id = u.job_id AND a.task_index = u.task_index AND a.attempt = l.last
   AND (a.end_us IS NULL OR a.end_us > u.start_us)
)
SELECT job_id, task_index, attempt, any_value(end_type) AS end_type, count(*) AS periods,
       CASE WHEN min(assigned_mem) = max(assigned_mem) THEN 0 ELSE regr_slope(assigned_mem, start_us / 3600000000) END AS growth_per_hour,
       CASE WHEN min(assigned_mem) < max(assigned_mem) THEN corr(assigned_mem, start_us / 3600000000) END AS steadiness
FROM owned WHERE attempt IS NOT NULL AND assigned_mem IS NOT NULL
GROUP BY job_id, task_index, attempt HAVING min(start_us) < max(start_us)
