-- Least squares of mean CPU use on requested CPU over tasks.
WITH r AS (
  SELECT job_id, task_index, avg(cpu_request) AS x FROM task_events
  WHERE cpu_request IS NOT NULL AND ram_request IS NOT NULL GROUP BY job_id, task_index
), u AS (SELECT job_id, task_index, avg(mean_cpu) AS y FROM task_usage GROUP BY job_id, task_index),
d AS (SELECT x, y FROM r JOIN u USING (job_id, task_index) WHERE x IS NOT NULL AND y IS NOT NULL),
m AS (SELECT count(*) AS n, covar_samp(x, y) AS cxy, var_samp(x) AS vx, var_samp(y) AS vy, avg(x) AS mx, avg(y) AS my FROM d)
SELECT n,
       CASE WHEN n >= 2 AND vx > 0 THEN my - cxy / vx * mx END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM m
