-- Hourly totals per task and machine.
WITH u AS (
  SELECT DISTINCT * FROM task_usage WHERE start_us < end_us AND end_us < 9223372036854775807
), h AS (
  SELECT *, unnest(range(start_us // 3600000000, (end_us - 1) // 3600000000 + 1)) AS hour FROM u
), o AS (
  SELECT *, least(end_us, (hour + 1) * 3600000000) - greatest(start_us, hour * 3600000000) AS overlap_us FROM h
)
SELECT job_id, task_index, machine_id, hour, hour // 24 AS day, CAST(sum(overlap_us) AS BIGINT) AS measured_us,
       coalesce(sum(mean_cpu * overlap_us / 1000000), 0) AS cpu_core_seconds,
       coalesce(sum(assigned_mem * overlap_us / 1000000), 0) AS mem_seconds, max(max_cpu) AS peak_cpu, max(max_mem) AS peak_mem
FROM o GROUP BY job_id, task_index, machine_id, hour
