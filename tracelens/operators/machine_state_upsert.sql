-- Current machine state after applying all rows in event-time order.
WITH e AS (
  SELECT *, CASE event_type WHEN 1 THEN 0 WHEN 0 THEN 1 WHEN 2 THEN 2 ELSE 3 END AS r
  FROM machine_events WHERE time_us <> 9223372036854775807
)
SELECT machine_id,
       coalesce(arg_max(event_type = 0, (time_us, r)) FILTER (WHERE event_type IN (0, 1)), false) AS up,
       max(time_us) AS last_change_us,
       arg_max(cpu, (time_us, r, cpu, memory)) FILTER (WHERE cpu IS NOT NULL) AS cpu,
       arg_max(memory, (time_us, r, cpu, memory)) FILTER (WHERE cpu IS NOT NULL) AS memory
FROM e GROUP BY machine_id
