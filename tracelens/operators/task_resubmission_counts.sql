-- Per task, rows of each kind with repeats collapsed.
SELECT job_id, task_index,
       CAST(count(*) FILTER (WHERE event_type = 0) AS BIGINT) AS submits,
       CAST(count(*) FILTER (WHERE event_type = 1) AS BIGINT) AS schedules,
       CAST(count(*) FILTER (WHERE event_type = 2) AS BIGINT) AS evictions,
       CAST(count(*) FILTER (WHERE event_type = 3) AS BIGINT) AS failures,
       CAST(count(*) FILTER (WHERE event_type = 5) AS BIGINT) AS kills,
       CAST(count(*) FILTER (WHERE event_type = 6) AS BIGINT) AS losses,
       count(*) FILTER (WHERE event_type = 0) > 1 AS resubmitted
FROM (SELECT DISTINCT * FROM task_events WHERE job_id IS NOT NULL AND task_index IS NOT NULL)
GROUP BY job_id, task_index
