-- Placements onto machines not up at that moment, by direct lookup of each machine's latest ADD/REMOVE.
WITH s AS (
  SELECT DISTINCT job_id, task_index, time_us, machine_id FROM task_events
  WHERE event_type = 1 AND machine_id IS NOT NULL AND time_us < 9223372036854775807
), st AS (
  SELECT s.*, (
    SELECT arg_max(m.event_type = 0, (m.time_us, CASE WHEN m.event_type = 1 THEN 0 ELSE 1 END))
    FROM machine_events m
    WHERE m.machine_id = s.machine_id AND m.event_type IN (0, 1) AND m.time_us <= s.time_us
      AND m.time_us <> 9223372036854775807
  ) AS up
  FROM s
)
SELECT job_id, task_index, time_us, machine_id,
       CASE WHEN machine_id IN (SELECT machine_id FROM machine_events) THEN 'down' ELSE 'unknown' END AS reason
FROM st WHERE up IS NULL OR NOT up
