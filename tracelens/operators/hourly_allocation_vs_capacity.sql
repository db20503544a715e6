-- Running attempts and requested CPU per hour, against capacity, by brute force.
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
), me AS (SELECT * FROM machine_events WHERE time_us <> 9223372036854775807),
hours AS (SELECT range AS hour FROM range(0, (SELECT coalesce(max(time_us) // 3600000000 + 1, 0) FROM me))),
ud AS (
  SELECT h.hour, m.machine_id, arg_max(m.event_type = 0, (m.time_us, CASE WHEN m.event_type = 1 THEN 0 ELSE 1 END)) AS up
  FROM hours h JOIN me m ON m.time_us <= h.hour * 3600000000 AND m.event_type IN (0, 1) GROUP BY h.hour, m.machine_id
), cap AS (
  SELECT h.hour, m.machine_id, arg_max(m.cpu, (m.time_us, m.cpu, m.memory)) AS cpu
  FROM hours h JOIN me m ON m.time_us <= h.hour * 3600000000 AND m.cpu IS NOT NULL GROUP BY h.hour, m.machine_id
), cu AS (
  SELECT hours.hour, coalesce(sum(cap.cpu) FILTER (WHERE ud.up), 0.0) AS cpu_up
  FROM hours LEFT JOIN ud ON hours.hour = ud.hour LEFT JOIN cap ON ud.hour = cap.hour AND ud.machine_id = cap.machine_id
  GROUP BY hours.hour
), run AS (
  SELECT h.hour, count(*) AS n, coalesce(sum(att.cpu_request), 0.0) AS req
  FROM hours h JOIN att ON att.schedule_us <= h.hour * 3600000000
   AND (att.end_us IS NULL OR att.end_us > h.hour * 3600000000)
  GROUP BY h.hour
)
SELECT CAST(cu.hour AS BIGINT) AS hour, CAST(coalesce(run.n, 0) AS BIGINT) AS running_attempts,
       coalesce(run.req, 0.0) AS cpu_requested, cu.cpu_up,
       CASE WHEN cu.cpu_up <> 0 THEN coalesce(run.req, 0.0) / cu.cpu_up END AS allocation
FROM cu LEFT JOIN run ON cu.hour = run.hour
