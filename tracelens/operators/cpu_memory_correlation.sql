-- Pearson coefficients over raw usage rows, NULL pairs skipped and read as zero.
WITH c AS (
  SELECT
    covar_samp(mean_cpu, assigned_mem) FILTER (WHERE mean_cpu IS NOT NULL AND assigned_mem IS NOT NULL) AS cm,
    stddev_samp(mean_cpu) FILTER (WHERE mean_cpu IS NOT NULL AND assigned_mem IS NOT NULL) AS sm1,
    stddev_samp(assigned_mem) FILTER (WHERE mean_cpu IS NOT NULL AND assigned_mem IS NOT NULL) AS sm2,
    covar_samp(coalesce(mean_cpu, 0), coalesce(assigned_mem, 0)) AS zm,
    stddev_samp(coalesce(mean_cpu, 0)) AS zm1, stddev_samp(coalesce(assigned_mem, 0)) AS zm2,
    covar_samp(max_cpu, max_mem) FILTER (WHERE max_cpu IS NOT NULL AND max_mem IS NOT NULL) AS cx,
    stddev_samp(max_cpu) FILTER (WHERE max_cpu IS NOT NULL AND max_mem IS NOT NULL) AS sx1,
    stddev_samp(max_mem) FILTER (WHERE max_cpu IS NOT NULL AND max_mem IS NOT NULL) AS sx2,
    covar_samp(coalesce(max_cpu, 0), coalesce(max_mem, 0)) AS zx,
    stddev_samp(coalesce(max_cpu, 0)) AS zx1, stddev_samp(coalesce(max_mem, 0)) AS zx2
  FROM task_usage
)
SELECT 'mean' AS pair, CASE WHEN sm1 * sm2 <> 0 THEN cm / (sm1 * sm2) END AS corr,
       CASE WHEN zm1 * zm2 <> 0 THEN zm / (zm1 * zm2) END AS corr_zero_filled FROM c
UNION ALL
SELECT 'max', CASE WHEN sx1 * sx2 <> 0 THEN cx / (sx1 * sx2) END,
       CASE WHEN zx1 * zx2 <> 0 THEN zx / (zx1 * zx2) END FROM c
