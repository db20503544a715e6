-- The ten machines with the most core-seconds on each day.
WITH d AS (
  SELECT start_us // 86400000000 AS day, machine_id, sum(mean_cpu * (end_us - start_us) / 1000000.0) AS core_seconds
  FROM (SELECT DISTINCT * FROM task_usage) WHERE start_us < end_us AND mean_cpu IS NOT NULL GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY core_seconds DESC, machine_id) AS rank FROM d)
SELECT CAST(day AS BIGINT) AS day, CAST(rank AS INTEGER) AS rank, machine_id, core_seconds FROM r WHERE rank <= 10
