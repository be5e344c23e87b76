-- Each account's hours with at least one forbidden read request.
WITH calls AS (
    SELECT DISTINCT call_id, c.user_id, called_at, operation,
           CASE WHEN c.user_id IS NULL THEN 'Guest' ELSE u.role END AS role
    FROM access_log c
    LEFT JOIN users u ON u.user_id = c.user_id
), judged AS (
    SELECT user_id, called_at, NOT coalesce(
        CASE WHEN operation IN ('user_context', 'my_profile', 'public_courses')
                  THEN role IN ('Admin', 'Instructor', 'TA', 'Student', 'Guest')
             WHEN operation IN ('student_profile', 'view_attendance')
                  THEN role IN ('Admin', 'Instructor', 'TA', 'Student')
             WHEN operation = 'view_grades' THEN role IN ('Admin', 'Instructor', 'Student')
             WHEN operation = 'account_profile' THEN role IN ('Admin', 'TA')
             WHEN operation IN ('list_users', 'list_pending') THEN role = 'Admin'
        END, false) AS denied
    FROM calls
)
SELECT user_id, date_trunc('hour', called_at) AS hour_start, count(*) AS calls,
       count(*) FILTER (denied) AS denied_calls, min(called_at) FILTER (denied) AS first_denied_at
FROM judged
GROUP BY user_id, hour_start
HAVING denied_calls > 0
