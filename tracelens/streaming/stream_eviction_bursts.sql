-- Machine slots with at least three distinct eviction rows.
WITH e AS (
  SELECT DISTINCT * FROM task_events
  WHERE event_type = 2 AND machine_id IS NOT NULL AND time_us > 0 AND time_us < 9223372036854775807
)
SELECT machine_id, CAST(time_us // 300000000 AS BIGINT) AS slot, count(*) AS evictions,
       count(DISTINCT (job_id, task_index)) AS tasks
FROM e GROUP BY 1, 2 HAVING count(*) >= 3
