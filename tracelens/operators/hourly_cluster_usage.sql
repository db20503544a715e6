-- Average cores in use per hour, each period spread over the hours it overlaps.
WITH u AS (SELECT * FROM (SELECT DISTINCT * FROM task_usage) WHERE start_us < end_us AND mean_cpu IS NOT NULL),
x AS (SELECT u.*, h.hour FROM u, LATERAL (SELECT unnest(range(start_us // 3600000000, (end_us - 1) // 3600000000 + 1)) AS hour) h)
SELECT CAST(hour AS BIGINT) AS hour, count(*) AS rows,
       sum(mean_cpu * (least(end_us, (hour + 1) * 3600000000) - greatest(start_us, hour * 3600000000)) / 3600000000.0) AS avg_cores_used
FROM x GROUP BY hour
