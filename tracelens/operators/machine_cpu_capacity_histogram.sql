-- Machines per CPU-capacity bin, by each machine's earliest capacity.
WITH caps AS (
  SELECT machine_id, arg_min(cpu, (time_us, cpu)) AS cpu
  FROM machine_events WHERE cpu IS NOT NULL GROUP BY machine_id
),
bins AS (
  SELECT * FROM (VALUES (0, 0.0, 0.2), (1, 0.2, 0.4), (2, 0.4, 0.6), (3, 0.6, 0.8), (4, 0.8, 1.0)) t(bin, bin_lo, bin_hi)
)
SELECT CAST(b.bin AS INTEGER) AS bin, CAST(b.bin_lo AS DOUBLE) AS bin_lo, CAST(b.bin_hi AS DOUBLE) AS bin_hi,
       CAST((SELECT count(*) FROM caps c WHERE c.cpu >= b.bin_lo
              AND (c.cpu < b.bin_hi OR (b.bin = 4 AND c.cpu <= b.bin_hi))
              AND NOT isnan(c.cpu)) AS BIGINT) AS machines,
       CAST((SELECT count(*) FROM caps) AS BIGINT) AS machines_total
FROM bins b
