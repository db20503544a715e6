-- Correlation of window CPU peaks with evictions, over all windows.
WITH w AS (
  SELECT machine_id, start_us, end_us, max(max_cpu) AS peak_cpu FROM task_usage
  WHERE machine_id IS NOT NULL AND start_us < end_us GROUP BY 1, 2, 3
), ev AS (
  SELECT w.machine_id, w.start_us, w.end_us, count(*) AS n
  FROM w JOIN task_events e ON e.machine_id = w.machine_id AND e.event_type = 2
   AND w.start_us < e.time_us AND e.time_us < w.end_us AND e.time_us <> 9223372036854775807
  GROUP BY 1, 2, 3
), a AS (
  SELECT w.peak_cpu, CAST(coalesce(ev.n, 0) AS DOUBLE) AS evictions
  FROM w LEFT JOIN ev USING (machine_id, start_us, end_us)
)
SELECT count(*) AS windows, CAST(count(*) FILTER (WHERE evictions > 0) AS BIGINT) AS windows_with_eviction,
       CASE WHEN stddev_samp(peak_cpu) FILTER (WHERE peak_cpu IS NOT NULL) * stddev_samp(evictions) FILTER (WHERE peak_cpu IS NOT NULL) <> 0
            THEN covar_samp(peak_cpu, evictions) FILTER (WHERE peak_cpu IS NOT NULL)
                 / (stddev_samp(peak_cpu) FILTER (WHERE peak_cpu IS NOT NULL) * stddev_samp(evictions) FILTER (WHERE peak_cpu IS NOT NULL)) END AS corr,
       avg(peak_cpu) FILTER (WHERE evictions > 0) AS mean_peak_with,
       avg(peak_cpu) FILTER (WHERE evictions = 0) AS mean_peak_without
FROM a
