-- Each user's submissions cut into sessions by gaps over 30 minutes.
WITH s AS (
  SELECT DISTINCT * FROM job_events WHERE event_type = 0 AND time_us > 0 AND time_us < 9223372036854775807
), g AS (
  SELECT *, coalesce(time_us - lag(time_us) OVER (PARTITION BY user_name ORDER BY time_us) > 1800000000, true) AS new
  FROM s
), n AS (
  SELECT *, sum(CASE WHEN new THEN 1 ELSE 0 END) OVER (PARTITION BY user_name ORDER BY time_us ROWS UNBOUNDED PRECEDING) AS session
  FROM g
)
SELECT user_name, min(time_us) AS session_start_us, max(time_us) AS session_end_us, count(*) AS submits,
       count(DISTINCT job_id) AS jobs
FROM n GROUP BY user_name, session
