-- Task evictions per day, one column per class.
SELECT CAST(time_us // 86400000000 AS BIGINT) AS day,
       CAST(count(*) FILTER (WHERE scheduling_class = 0) AS BIGINT) AS class_0,
       CAST(count(*) FILTER (WHERE scheduling_class = 1) AS BIGINT) AS class_1,
       CAST(count(*) FILTER (WHERE scheduling_class = 2) AS BIGINT) AS class_2,
       CAST(count(*) FILTER (WHERE scheduling_class = 3) AS BIGINT) AS class_3,
       CAST(count(*) FILTER (WHERE scheduling_class IS NULL OR scheduling_class NOT IN (0, 1, 2, 3)) AS BIGINT) AS other_class,
       count(*) AS total
FROM task_events WHERE event_type = 2 AND time_us > 0 AND time_us < 9223372036854775807
GROUP BY 1
