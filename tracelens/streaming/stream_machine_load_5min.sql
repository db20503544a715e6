-- Usage rows, CPU used and peak CPU per machine and 5-minute slot.
SELECT machine_id, CAST(start_us // 300000000 AS BIGINT) AS slot, count(*) AS rows,
       sum(mean_cpu) AS cpu_used, max(max_cpu) AS max_cpu
FROM task_usage GROUP BY 1, 2
