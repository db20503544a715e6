-- Valid task usage rows, as loaded.
SELECT * FROM task_usage
WHERE start_us IS NOT NULL AND end_us IS NOT NULL AND job_id IS NOT NULL AND task_index IS NOT NULL
  AND machine_id IS NOT NULL AND start_us >= 0 AND start_us < end_us
  AND (mean_cpu IS NULL OR (mean_cpu >= 0 AND NOT isnan(mean_cpu)))
  AND (canonical_mem IS NULL OR (canonical_mem >= 0 AND NOT isnan(canonical_mem)))
  AND (assigned_mem IS NULL OR (assigned_mem >= 0 AND NOT isnan(assigned_mem)))
  AND (max_mem IS NULL OR (max_mem >= 0 AND NOT isnan(max_mem)))
  AND (max_cpu IS NULL OR (max_cpu >= 0 AND NOT isnan(max_cpu)))
  AND (sample_portion IS NULL OR (sample_portion >= 0 AND NOT isnan(sample_portion)))
