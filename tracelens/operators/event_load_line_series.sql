-- The line series of window peaks against event count.
WITH w AS (
  SELECT machine_id, start_us, end_us, count(*) AS usage_rows, avg(max_cpu) AS avg_max_cpu, avg(max_mem) AS avg_max_mem
  FROM task_usage WHERE machine_id IS NOT NULL GROUP BY 1, 2, 3
), e AS (
  SELECT machine_id, time_us, event_type FROM task_events
  WHERE machine_id IS NOT NULL AND time_us <> 9223372036854775807
), wel AS (
  SELECT w.machine_id, w.start_us, w.end_us, any_value(w.usage_rows) AS usage_rows, count(*) AS events,
         CAST(count(*) FILTER (WHERE e.event_type = 2) AS BIGINT) AS evictions,
         any_value(w.usage_rows) * count(*) AS joined_rows,
         any_value(w.avg_max_cpu) AS avg_max_cpu, any_value(w.avg_max_mem) AS avg_max_mem
  FROM w JOIN e ON w.machine_id = e.machine_id AND w.start_us < e.time_us AND e.time_us < w.end_us
  GROUP BY 1, 2, 3
), g AS (SELECT joined_rows AS event_count, avg(avg_max_cpu) AS c, avg(avg_max_mem) AS m FROM wel GROUP BY joined_rows ORDER BY event_count LIMIT 1000)
SELECT event_count AS x, 'avg_max_cpu' AS series, c AS y FROM g UNION ALL SELECT event_count, 'avg_max_mem', m FROM g
