-- Slowdown of the measured rows of other jobs, by pairing jobs with rows at the same place.
WITH u AS (
  SELECT DISTINCT * FROM task_usage
), places AS (
  SELECT DISTINCT machine_id, start_us // 300000000 AS slot, job_id FROM u
), m AS (
  SELECT machine_id, start_us // 300000000 AS slot, job_id, cpi / avg(cpi) OVER (PARTITION BY job_id) AS slowdown FROM u WHERE cpi > 0
)
SELECT p.job_id, count(DISTINCT (p.machine_id, p.slot)) AS shared_places, count(*) AS neighbour_rows, avg(slowdown) AS neighbour_slowdown
FROM places p JOIN m ON m.machine_id = p.machine_id AND m.slot = p.slot AND m.job_id <> p.job_id
GROUP BY p.job_id
