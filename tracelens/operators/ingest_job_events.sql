-- Valid job event rows, as loaded.
SELECT * FROM job_events
WHERE time_us IS NOT NULL AND job_id IS NOT NULL AND event_type IS NOT NULL AND time_us >= 0
  AND event_type BETWEEN 0 AND 8 AND (scheduling_class IS NULL OR scheduling_class BETWEEN 0 AND 3)
