-- Job event rows and distinct jobs per scheduling class.
SELECT scheduling_class, count(*) AS events, count(DISTINCT job_id) AS jobs
FROM job_events GROUP BY scheduling_class
