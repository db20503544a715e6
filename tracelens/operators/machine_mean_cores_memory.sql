-- Mean cores and memory per distinct machine, from each machine's latest record.
WITH l AS (
  SELECT machine_id,
         arg_max(cpu_count, (time_s, cpu_count, memory_size, trim(failure_domain_1))) AS cpu_count,
         arg_max(memory_size, (time_s, cpu_count, memory_size, trim(failure_domain_1))) AS memory_size,
         arg_max(trim(failure_domain_1), (time_s, cpu_count, memory_size, trim(failure_domain_1))) AS failure_domain_1
  FROM machine_meta WHERE cpu_count IS NOT NULL GROUP BY machine_id
)
SELECT (SELECT count(DISTINCT machine_id) FROM machine_meta) AS machines, count(*) AS machines_with_values, avg(cpu_count) AS avg_cpu_count, avg(memory_size) AS avg_memory_size FROM l
