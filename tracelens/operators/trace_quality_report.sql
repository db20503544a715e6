-- Row counts, repeats and unusual times per trace table.
SELECT 'machine_events' AS table_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM machine_events)) AS distinct_rows,
       CAST(count(*) FILTER (WHERE time_us = 0) AS BIGINT) AS zero_time_rows,
       CAST(count(*) FILTER (WHERE time_us = 9223372036854775807) AS BIGINT) AS sentinel_rows,
       CAST(count(*) FILTER (WHERE time_us IS NULL) AS BIGINT) AS null_time_rows,
       min(time_us) FILTER (WHERE time_us <> 0 AND time_us <> 9223372036854775807) AS min_time,
       max(time_us) FILTER (WHERE time_us <> 0 AND time_us <> 9223372036854775807) AS max_time
FROM machine_events
UNION ALL
SELECT 'job_events' AS table_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM job_events)) AS distinct_rows,
       CAST(count(*) FILTER (WHERE time_us = 0) AS BIGINT) AS zero_time_rows,
       CAST(count(*) FILTER (WHERE time_us = 9223372036854775807) AS BIGINT) AS sentinel_rows,
       CAST(count(*) FILTER (WHERE time_us IS NULL) AS BIGINT) AS null_time_rows,
       min(time_us) FILTER (WHERE time_us <> 0 AND time_us <> 9223372036854775807) AS min_time,
       max(time_us) FILTER (WHERE time_us <> 0 AND time_us <> 9223372036854775807) AS max_time
FROM job_events
UNION ALL
SELECT 'task_events' AS table_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM task_events)) AS distinct_rows,
       CAST(count(*) FILTER (WHERE time_us = 0) AS BIGINT) AS zero_time_rows,
       CAST(count(*) FILTER (WHERE time_us = 9223372036854775807) AS BIGINT) AS sentinel_rows,
       CAST(count(*) FILTER (WHERE time_us IS NULL) AS BIGINT) AS null_time_rows,
       min(time_us) FILTER (WHERE time_us <> 0 AND time_us <> 9223372036854775807) AS min_time,
       max(time_us) FILTER (WHERE time_us <> 0 AND time_us <> 9223372036854775807) AS max_time
FROM task_events
UNION ALL
SELECT 'task_usage' AS table_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM task_usage)) AS distinct_rows,
       CAST(count(*) FILTER (WHERE start_us = 0) AS BIGINT) AS zero_time_rows,
       CAST(count(*) FILTER (WHERE start_us = 9223372036854775807) AS BIGINT) AS sentinel_rows,
       CAST(count(*) FILTER (WHERE start_us IS NULL) AS BIGINT) AS null_time_rows,
       min(start_us) FILTER (WHERE start_us <> 0 AND start_us <> 9223372036854775807) AS min_time,
       max(start_us) FILTER (WHERE start_us <> 0 AND start_us <> 9223372036854775807) AS max_time
FROM task_usage
UNION ALL
SELECT 'machine_meta' AS table_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM machine_meta)) AS distinct_rows,
       CAST(count(*) FILTER (WHERE time_s = 0) AS BIGINT) AS zero_time_rows,
       CAST(count(*) FILTER (WHERE time_s = 9223372036854775807) AS BIGINT) AS sentinel_rows,
       CAST(count(*) FILTER (WHERE time_s IS NULL) AS BIGINT) AS null_time_rows,
       min(time_s) FILTER (WHERE time_s <> 0 AND time_s <> 9223372036854775807) AS min_time,
       max(time_s) FILTER (WHERE time_s <> 0 AND time_s <> 9223372036854775807) AS max_time
FROM machine_meta
