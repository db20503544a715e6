-- Task event rows and distinct (job, task) pairs per scheduling class.
SELECT scheduling_class, count(*) AS events,
       count(DISTINCT CASE WHEN job_id IS NOT NULL AND task_index IS NOT NULL THEN (job_id, task_index) END) AS tasks
FROM task_events GROUP BY scheduling_class
