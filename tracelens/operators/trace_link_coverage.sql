-- Rows and keys of each table that another one lacks.
SELECT 'task_usage' AS from_table, 'task_events' AS to_table, count(*) AS key_rows, count(DISTINCT k) AS keys,
       count(DISTINCT k) FILTER (WHERE NOT found) AS missing_keys, count(*) FILTER (WHERE NOT found) AS missing_rows
FROM (SELECT (job_id, task_index) AS k, (job_id, task_index) IN (SELECT (job_id, task_index) FROM task_events WHERE job_id IS NOT NULL AND task_index IS NOT NULL) AS found FROM task_usage WHERE job_id IS NOT NULL AND task_index IS NOT NULL)
UNION ALL
SELECT 'task_events' AS from_table, 'task_usage' AS to_table, count(*) AS key_rows, count(DISTINCT k) AS keys,
       count(DISTINCT k) FILTER (WHERE NOT found) AS missing_keys, count(*) FILTER (WHERE NOT found) AS missing_rows
FROM (SELECT (job_id, task_index) AS k, (job_id, task_index) IN (SELECT (job_id, task_index) FROM task_usage WHERE job_id IS NOT NULL AND task_index IS NOT NULL) AS found FROM task_events WHERE job_id IS NOT NULL AND task_index IS NOT NULL)
UNION ALL
SELECT 'task_events' AS from_table, 'job_events' AS to_table, count(*) AS key_rows, count(DISTINCT k) AS keys,
       count(DISTINCT k) FILTER (WHERE NOT found) AS missing_keys, count(*) FILTER (WHERE NOT found) AS missing_rows
FROM (SELECT job_id AS k, job_id IN (SELECT job_id FROM job_events WHERE job_id IS NOT NULL) AS found FROM task_events WHERE job_id IS NOT NULL)
UNION ALL
SELECT 'job_events' AS from_table, 'task_events' AS to_table, count(*) AS key_rows, count(DISTINCT k) AS keys,
       count(DISTINCT k) FILTER (WHERE NOT found) AS missing_keys, count(*) FILTER (WHERE NOT found) AS missing_rows
FROM (SELECT job_id AS k, job_id IN (SELECT job_id FROM task_events WHERE job_id IS NOT NULL) AS found FROM job_events WHERE job_id IS NOT NULL)
UNION ALL
SELECT 'task_usage' AS from_table, 'machine_events' AS to_table, count(*) AS key_rows, count(DISTINCT k) AS keys,
       count(DISTINCT k) FILTER (WHERE NOT found) AS missing_keys, count(*) FILTER (WHERE NOT found) AS missing_rows
FROM (SELECT machine_id AS k, machine_id IN (SELECT machine_id FROM machine_events WHERE machine_id IS NOT NULL) AS found FROM task_usage WHERE machine_id IS NOT NULL)
UNION ALL
SELECT 'task_events' AS from_table, 'machine_events' AS to_table, count(*) AS key_rows, count(DISTINCT k) AS keys,
       count(DISTINCT k) FILTER (WHERE NOT found) AS missing_keys, count(*) FILTER (WHERE NOT found) AS missing_rows
FROM (SELECT machine_id AS k, machine_id IN (SELECT machine_id FROM machine_events WHERE machine_id IS NOT NULL) AS found FROM task_events WHERE machine_id IS NOT NULL)
