-- Each account's visits: runs of calls that are at most 30 minutes apart.
WITH calls AS (
    SELECT user_id, called_at, operation,
           lag(called_at) OVER (PARTITION BY user_id ORDER BY called_at, call_id) AS previous_at
    FROM (SELECT DISTINCT * FROM access_log WHERE user_id IS NOT NULL)
), visits AS (
    SELECT *, count(*) FILTER (called_at > previous_at + INTERVAL 30 MINUTE)
                  OVER (PARTITION BY user_id ORDER BY called_at) AS visit
    FROM calls
)
SELECT user_id, min(called_at) AS session_start, max(called_at) AS session_end, count(*) AS calls,
       count(*) FILTER (operation IN ('view_grades', 'view_attendance')) AS secret_calls
FROM visits
GROUP BY user_id, visit
