-- Valid task event rows, as loaded.
SELECT * FROM task_events
WHERE time_us IS NOT NULL AND job_id IS NOT NULL AND task_index IS NOT NULL AND event_type IS NOT NULL
  AND time_us >= 0 AND task_index >= 0 AND event_type BETWEEN 0 AND 8
  AND (scheduling_class IS NULL OR scheduling_class BETWEEN 0 AND 3) AND (priority IS NULL OR priority BETWEEN 0 AND 11)
  AND (cpu_request IS NULL OR cpu_request >= 0) AND (ram_request IS NULL OR ram_request >= 0)
  AND (disk_request IS NULL OR disk_request >= 0)
