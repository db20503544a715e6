-- One row per task over all logs.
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
), a AS (
  SELECT job_id, task_index, count(*) AS attempts, count(*) FILTER (WHERE end_type = 2) AS evictions,
         arg_max(CASE WHEN end_type IS NULL THEN -1 ELSE end_type END, attempt) AS last_end_type
  FROM att GROUP BY job_id, task_index
), t AS (
  SELECT job_id, task_index, min(user_name) AS user_name, min((time_us, scheduling_class, priority)) AS f,
         avg(cpu_request) FILTER (WHERE ram_request IS NOT NULL) AS avg_cpu_request,
         avg(ram_request) FILTER (WHERE cpu_request IS NOT NULL) AS avg_ram_request
  FROM task_events GROUP BY job_id, task_index
), u AS (
  SELECT job_id, task_index, sum(mean_cpu * (end_us - start_us) / 1000000) FILTER (WHERE start_us < end_us) AS core_seconds,
         max(max_cpu) AS peak_cpu, max(max_mem) AS peak_mem
  FROM (SELECT DISTINCT * FROM task_usage) GROUP BY job_id, task_index
), names AS (
  SELECT job_id, min(logical_job_name) AS logical_job_name FROM job_events GROUP BY job_id
)
SELECT job_id, task_index, user_name, logical_job_name, f[2] AS scheduling_class, f[3] AS priority, avg_cpu_request, avg_ram_request,
       coalesce(attempts, 0) AS attempts, coalesce(evictions, 0) AS evictions, nullif(last_end_type, -1) AS last_end_type,
       coalesce(core_seconds, 0) AS core_seconds, peak_cpu, peak_mem
FROM t LEFT JOIN a USING (job_id, task_index) FULL JOIN u USING (job_id, task_index) LEFT JOIN names USING (job_id)
