-- Per job: rows, tasks, machines, core-seconds, memory-seconds, peak CPU.
SELECT job_id, count(*) AS usage_rows, count(DISTINCT task_index) AS tasks, count(DISTINCT machine_id) AS machines,
       sum(CASE WHEN start_us < end_us THEN mean_cpu * ((end_us - start_us) / 1000000.0) END) AS cpu_core_seconds,
       sum(CASE WHEN start_us < end_us THEN assigned_mem * ((end_us - start_us) / 1000000.0) END) AS mem_seconds,
       max(max_cpu) AS peak_max_cpu
FROM (SELECT DISTINCT * FROM task_usage) GROUP BY job_id
