-- Task event rows per class, one column per event kind.
SELECT scheduling_class, count(*) AS events,
       CAST(count(*) FILTER (WHERE event_type = 0) AS BIGINT) AS submit,
       CAST(count(*) FILTER (WHERE event_type = 1) AS BIGINT) AS schedule,
       CAST(count(*) FILTER (WHERE event_type = 2) AS BIGINT) AS evict,
       CAST(count(*) FILTER (WHERE event_type = 3) AS BIGINT) AS fail,
       CAST(count(*) FILTER (WHERE event_type = 4) AS BIGINT) AS finish,
       CAST(count(*) FILTER (WHERE event_type = 5) AS BIGINT) AS kill,
       CAST(count(*) FILTER (WHERE event_type = 6) AS BIGINT) AS lost,
       CAST(count(*) FILTER (WHERE event_type = 7) AS BIGINT) AS update_pending,
       CAST(count(*) FILTER (WHERE event_type = 8) AS BIGINT) AS update_running,
       CAST(count(*) FILTER (WHERE event_type IS NULL OR event_type NOT BETWEEN 0 AND 8) AS BIGINT) AS other
FROM task_events GROUP BY scheduling_class
