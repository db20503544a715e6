-- Per job: distinct tasks, distinct machines, and machines counting "unplaced" once.
SELECT job_id, count(DISTINCT task_index) AS tasks, count(DISTINCT machine_id) AS machines,
       count(DISTINCT machine_id) + max(CASE WHEN machine_id IS NULL THEN 1 ELSE 0 END) AS machines_incl_unplaced
FROM task_events WHERE job_id IS NOT NULL GROUP BY job_id
