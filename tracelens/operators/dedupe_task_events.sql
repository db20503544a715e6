-- Distinct task event rows with their copy counts.
SELECT *, count(*) AS copies FROM task_events GROUP BY ALL
