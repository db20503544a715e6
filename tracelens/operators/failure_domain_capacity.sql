-- Cores and memory per failure domain.
WITH l AS (
  SELECT machine_id,
         arg_max(cpu_count, (time_s, cpu_count, memory_size, trim(failure_domain_1))) AS cpu_count,
         arg_max(memory_size, (time_s, cpu_count, memory_size, trim(failure_domain_1))) AS memory_size,
         arg_max(trim(failure_domain_1), (time_s, cpu_count, memory_size, trim(failure_domain_1))) AS failure_domain_1
  FROM machine_meta WHERE cpu_count IS NOT NULL GROUP BY machine_id
)
SELECT failure_domain_1, count(*) AS machines, CAST(sum(cpu_count) AS BIGINT) AS cores, sum(memory_size) AS memory, sum(cpu_count) / (SELECT sum(cpu_count) FROM l) AS core_share FROM l GROUP BY failure_domain_1
