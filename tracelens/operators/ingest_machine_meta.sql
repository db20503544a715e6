-- Valid second-provider machine rows with a trimmed, upper-case status.
SELECT machine_id, time_s, failure_domain_1, failure_domain_2, cpu_count, memory_size, upper(trim(status)) AS status
FROM machine_meta WHERE machine_id IS NOT NULL AND time_s IS NOT NULL AND time_s >= 0
