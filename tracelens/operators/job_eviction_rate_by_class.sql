-- Share of job event rows that are evictions, per class.
SELECT scheduling_class, count(*) AS events,
       CAST(count(*) FILTER (WHERE event_type = 2) AS BIGINT) AS evictions,
       count(*) FILTER (WHERE event_type = 2) / count(*) AS eviction_rate
FROM job_events GROUP BY scheduling_class
