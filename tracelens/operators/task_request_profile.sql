-- Per task, mean requests over rows stating both.
SELECT job_id, task_index, avg(cpu_request) AS avg_cpu_request, avg(ram_request) AS avg_ram_request
FROM task_events WHERE cpu_request IS NOT NULL AND ram_request IS NOT NULL GROUP BY job_id, task_index
