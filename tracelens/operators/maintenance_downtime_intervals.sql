-- Downtime intervals: each ADD with a preceding non-UPDATE row of its machine.
WITH ev AS (
  SELECT machine_id, time_us, event_type, cpu,
         lag(time_us) OVER w AS down_us,
         lag(event_type) OVER w AS prev_type
  FROM machine_events
  WHERE event_type <> 2 AND time_us <> 0 AND time_us <> 9223372036854775807
  WINDOW w AS (PARTITION BY machine_id ORDER BY time_us, event_type DESC, cpu ASC NULLS FIRST)
)
SELECT machine_id, down_us, time_us AS up_us, cpu,
       time_us - down_us AS downtime_us,
       CAST(time_us - down_us AS DOUBLE) * cpu AS lost_cpu_us,
       prev_type = 1 AS after_remove
FROM ev
WHERE event_type = 0 AND down_us IS NOT NULL
