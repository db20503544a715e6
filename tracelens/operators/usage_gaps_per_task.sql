-- Gaps in each task's usage record.
WITH u AS (SELECT DISTINCT * FROM task_usage),
o AS (
  SELECT job_id, task_index, start_us, end_us,
         max(end_us) OVER (PARTITION BY job_id, task_index ORDER BY start_us, end_us ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM u WHERE start_us < end_us
)
SELECT job_id, task_index, count(*) AS periods, count(*) FILTER (WHERE start_us > seen) AS gaps,
       CAST(coalesce(sum(CASE WHEN start_us > seen THEN start_us - seen END), 0) AS BIGINT) AS gap_us,
       min(start_us) AS first_start_us, max(end_us) AS last_end_us
FROM o GROUP BY job_id, task_index
