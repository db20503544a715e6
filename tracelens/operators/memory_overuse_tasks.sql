-- Tasks whose peak memory exceeded their largest request.
WITH r AS (SELECT job_id, task_index, max(ram_request) AS ram_request FROM task_events GROUP BY ALL),
p AS (SELECT job_id, task_index, max(max_mem) AS peak_mem FROM task_usage GROUP BY ALL)
SELECT r.job_id, r.task_index, ram_request, peak_mem, peak_mem / ram_request AS ratio
FROM r JOIN p ON r.job_id = p.job_id AND r.task_index = p.task_index
WHERE ram_request > 0 AND peak_mem > ram_request
