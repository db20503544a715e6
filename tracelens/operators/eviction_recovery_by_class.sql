-- What follows evictions, per class.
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
), n AS (
  SELECT *, lead(schedule_us) OVER w - end_us AS restart_us, lead(machine_id) OVER w AS next_machine,
         coalesce(bool_or(end_type = 4) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), false) AS finishes
  FROM att WINDOW w AS (PARTITION BY job_id, task_index ORDER BY attempt)
)
SELECT scheduling_class, count(*) AS evictions, count(restart_us) AS restarted,
       count(*) FILTER (WHERE machine_id <> next_machine) AS moved, count(*) FILTER (WHERE finishes) AS finished,
       CAST(quantile_disc(restart_us, 0.5) AS BIGINT) AS p50_restart_us, CAST(quantile_disc(restart_us, 0.9) AS BIGINT) AS p90_restart_us
FROM n WHERE end_type = 2 AND end_us > 0 GROUP BY scheduling_class
