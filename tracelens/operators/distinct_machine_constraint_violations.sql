-- Distinct-machine jobs with two tasks on one machine at once, by direct self-join.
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
), c AS (SELECT DISTINCT job_id FROM task_events WHERE different_machine = 1 AND job_id IS NOT NULL),
h AS (SELECT max(time_us) AS hz FROM task_events WHERE time_us <> 9223372036854775807),
a AS (SELECT att.job_id, machine_id, task_index, schedule_us AS st, coalesce(end_us, h.hz) AS en
      FROM att, h WHERE machine_id IS NOT NULL AND job_id IN (SELECT job_id FROM c))
SELECT DISTINCT x.job_id, x.machine_id, x.task_index AS task_a, y.task_index AS task_b, greatest(x.st, y.st) AS overlap_start_us
FROM a x JOIN a y ON x.job_id = y.job_id AND x.machine_id = y.machine_id AND x.task_index < y.task_index
WHERE greatest(x.st, y.st) < least(x.en, y.en)
