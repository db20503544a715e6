-- Every usage row paired with each task event strictly inside its period on its machine.
SELECT u.machine_id, u.start_us, u.end_us, u.job_id AS usage_job_id, u.task_index AS usage_task_index,
       u.max_cpu, u.max_mem, e.time_us AS event_time_us, e.job_id AS event_job_id,
       e.task_index AS event_task_index, e.event_type
FROM task_usage u JOIN task_events e
  ON u.machine_id = e.machine_id AND u.start_us < e.time_us AND e.time_us < u.end_us
WHERE e.time_us <> 9223372036854775807
