-- Evictions and what happened near them on their machine.
WITH placed AS (
  SELECT * FROM task_events WHERE machine_id IS NOT NULL AND time_us <> 9223372036854775807
), e AS (
  SELECT job_id, task_index, time_us, machine_id, min(priority) AS priority
  FROM placed WHERE event_type = 2 AND time_us <> 0 GROUP BY ALL
), slots AS (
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
SELECT machine_id, slot, tasks, cpu_used, capacity, cpu_used - capacity AS excess FROM util WHERE capacity IS NOT NULL AND cpu_used > capacity
)
SELECT e.*,
  EXISTS (SELECT 1 FROM machine_events m WHERE m.event_type = 1 AND m.machine_id = e.machine_id
          AND m.time_us BETWEEN e.time_us - 300000000 AND e.time_us + 300000000) AS machine_removed,
  EXISTS (SELECT 1 FROM placed p WHERE p.event_type = 1 AND p.machine_id = e.machine_id AND p.priority > e.priority
          AND (p.job_id <> e.job_id OR p.task_index <> e.task_index)
          AND p.time_us BETWEEN e.time_us - 300000000 AND e.time_us + 300000000) AS preempted,
  EXISTS (SELECT 1 FROM slots WHERE slots.machine_id = e.machine_id AND slots.slot = e.time_us // 300000000) AS overcommitted
FROM e
