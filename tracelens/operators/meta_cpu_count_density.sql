-- Density histogram of core counts over 100 equal bins.
WITH v AS (SELECT CAST(cpu_count AS DOUBLE) AS x FROM machine_meta WHERE cpu_count IS NOT NULL AND NOT isnan(CAST(cpu_count AS DOUBLE))),
s0 AS (SELECT min(x) AS lo0, max(x) AS hi0, count(*) AS total FROM v HAVING count(*) > 0),
s AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi, total FROM s0),
e AS (SELECT b.range AS bin, lo + b.range * ((hi - lo) / 100.0) AS blo,
             CASE WHEN b.range = 99 THEN hi ELSE lo + (b.range + 1) * ((hi - lo) / 100.0) END AS bhi, total, (hi - lo) / 100.0 AS w
      FROM s, range(0, 100) b)
SELECT CAST(e.bin AS INTEGER) AS bin, e.blo AS bin_lo, e.bhi AS bin_hi,
       count(v.x) AS n, count(v.x) / (any_value(e.total) * any_value(e.w)) AS density
FROM e LEFT JOIN v ON v.x >= e.blo AND (v.x < e.bhi OR (e.bin = 99 AND v.x <= e.bhi))
GROUP BY e.bin, e.blo, e.bhi
