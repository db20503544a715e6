-- Bar chart series: machines per capacity bin, labelled by the upper edge.
WITH caps AS (
  SELECT machine_id, arg_min(cpu, (time_us, cpu)) AS cpu FROM machine_events WHERE cpu IS NOT NULL GROUP BY machine_id
), bins AS (SELECT * FROM (VALUES (0, 0.0, 0.2), (1, 0.2, 0.4), (2, 0.4, 0.6), (3, 0.6, 0.8), (4, 0.8, 1.0)) t(bin, lo, hi))
SELECT CAST(b.hi AS DOUBLE) AS x, 'machines' AS series,
       CAST((SELECT count(*) FROM caps c WHERE c.cpu >= b.lo AND (c.cpu < b.hi OR (b.bin = 4 AND c.cpu <= b.hi))
             AND NOT isnan(c.cpu)) AS DOUBLE) AS y
FROM bins b ORDER BY x
