-- Sessions: an ADD while down starts one, the next REMOVE ends it.
WITH ev AS (
  SELECT DISTINCT machine_id, time_us, event_type FROM machine_events
  WHERE event_type IN (0, 1) AND time_us <> 9223372036854775807
),
o AS (
  SELECT *, lag(event_type) OVER w AS prev_type,
         min(CASE WHEN event_type = 1 THEN time_us END) OVER (
           PARTITION BY machine_id ORDER BY time_us, event_type DESC
           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_remove
  FROM ev
  WINDOW w AS (PARTITION BY machine_id ORDER BY time_us, event_type DESC)
)
SELECT machine_id, time_us AS up_us, next_remove AS down_us, next_remove - time_us AS uptime_us
FROM o WHERE event_type = 0 AND (prev_type IS NULL OR prev_type = 1)
