-- Every usage row once per occurrence.
SELECT * FROM task_usage
