-- Per machine and 5-minute slot: CPU used against capacity in force at the slot start.
WITH s AS (
  SELECT machine_id, start_us // 300000000 AS slot, count(DISTINCT (job_id, task_index)) AS tasks, sum(mean_cpu) AS cpu_used
  FROM (SELECT DISTINCT * FROM task_usage) WHERE start_us < end_us GROUP BY machine_id, slot
), cap AS (
  SELECT s.machine_id, s.slot, arg_max(m.cpu, (m.time_us, m.cpu)) AS capacity
  FROM s JOIN machine_events m ON m.machine_id = s.machine_id AND m.time_us <= s.slot * 300000000
   AND m.cpu IS NOT NULL AND m.time_us <> 9223372036854775807
  GROUP BY s.machine_id, s.slot
), util AS (
  SELECT s.machine_id, CAST(s.slot AS BIGINT) AS slot, s.tasks, s.cpu_used, cap.capacity,
         CASE WHEN cap.capacity <> 0 THEN s.cpu_used / cap.capacity END AS utilization
  FROM s LEFT JOIN cap ON s.machine_id = cap.machine_id AND s.slot = cap.slot
)
SELECT * FROM util
