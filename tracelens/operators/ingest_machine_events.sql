-- Valid machine event rows, as loaded.
SELECT * FROM machine_events
WHERE time_us IS NOT NULL AND machine_id IS NOT NULL AND event_type IS NOT NULL AND time_us >= 0
  AND event_type BETWEEN 0 AND 2 AND (cpu IS NULL OR cpu BETWEEN 0 AND 1) AND (memory IS NULL OR memory BETWEEN 0 AND 1)
