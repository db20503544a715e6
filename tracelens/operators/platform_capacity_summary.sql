-- Capacity per platform from each machine's latest row with a cpu.
WITH l AS (
  SELECT machine_id,
         arg_max(platform_id, (time_us, cpu, memory, platform_id)) AS platform_id,
         arg_max(cpu, (time_us, cpu, memory, platform_id)) AS cpu,
         arg_max(memory, (time_us, cpu, memory, platform_id)) AS memory
  FROM machine_events
  WHERE time_us <> 9223372036854775807 AND cpu IS NOT NULL
  GROUP BY machine_id
)
SELECT platform_id, count(*) AS machines, sum(cpu) AS total_cpu, sum(memory) AS total_memory, avg(cpu) AS avg_cpu
FROM l GROUP BY platform_id
