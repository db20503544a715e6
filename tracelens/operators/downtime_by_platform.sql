-- Downtime and lost capacity per platform (platform of each machine's latest row).
WITH ev AS (
  SELECT machine_id, time_us, event_type, cpu,
         lag(time_us) OVER w AS down_us, lag(event_type) OVER w AS prev_type
  FROM machine_events
  WHERE event_type <> 2 AND time_us <> 0 AND time_us <> 9223372036854775807
  WINDOW w AS (PARTITION BY machine_id ORDER BY time_us, event_type DESC, cpu ASC NULLS FIRST)
), iv AS (
  SELECT machine_id, time_us - down_us AS downtime_us, CAST(time_us - down_us AS DOUBLE) * cpu AS lost, prev_type = 1 AS after_remove
  FROM ev WHERE event_type = 0 AND down_us IS NOT NULL
), p AS (
  SELECT machine_id, arg_max(platform_id, (time_us, platform_id)) AS platform_id
  FROM machine_events WHERE time_us <> 9223372036854775807 GROUP BY machine_id
)
SELECT p.platform_id, count(DISTINCT iv.machine_id) AS machines, count(*) AS intervals,
       CAST(count(*) FILTER (WHERE after_remove) AS BIGINT) AS intervals_after_remove,
       CAST(sum(downtime_us) AS BIGINT) AS downtime_us, sum(lost) AS lost_cpu_us
FROM iv LEFT JOIN p USING (machine_id) GROUP BY p.platform_id
