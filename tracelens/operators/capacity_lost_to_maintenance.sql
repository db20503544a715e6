-- Share of CPU capacity lost to maintenance, three ways.
WITH ev AS (
  SELECT machine_id, time_us, event_type, cpu,
         lag(time_us) OVER w AS down_us,
         lag(event_type) OVER w AS prev_type
  FROM machine_events
  WHERE event_type <> 2 AND time_us <> 0 AND time_us <> 9223372036854775807
  WINDOW w AS (PARTITION BY machine_id ORDER BY time_us, event_type DESC, cpu ASC NULLS FIRST)
),
iv AS (
  SELECT CAST(time_us - down_us AS DOUBLE) * cpu AS lost, prev_type = 1 AS after_remove
  FROM ev WHERE event_type = 0 AND down_us IS NOT NULL
),
l AS (
  SELECT coalesce(sum(lost), 0.0) AS lost_cpu_us,
         coalesce(sum(CASE WHEN after_remove THEN lost END), 0.0) AS lost_r
  FROM iv
),
h AS (SELECT max(time_us) AS horizon_us FROM machine_events WHERE time_us <> 9223372036854775807),
c AS (
  SELECT sum(cpu) AS total_cpu
  FROM (SELECT DISTINCT machine_id, cpu FROM machine_events WHERE cpu IS NOT NULL)
)
SELECT lost_cpu_us, horizon_us, total_cpu,
       CASE WHEN CAST(horizon_us AS DOUBLE) * total_cpu - lost_cpu_us <> 0
            THEN 100.0 * lost_cpu_us / (CAST(horizon_us AS DOUBLE) * total_cpu - lost_cpu_us) END AS lost_pct,
       CASE WHEN CAST(horizon_us AS DOUBLE) * total_cpu <> 0
            THEN 100.0 * lost_cpu_us / (CAST(horizon_us AS DOUBLE) * total_cpu) END AS lost_pct_of_total,
       CASE WHEN CAST(horizon_us AS DOUBLE) * total_cpu <> 0
            THEN 100.0 * lost_r / (CAST(horizon_us AS DOUBLE) * total_cpu) END AS strict_lost_pct_of_total
FROM l, h, c
