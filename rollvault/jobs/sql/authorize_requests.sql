-- Whether the stored role of each request's sender may call its operation.
WITH requests (log_name, entry_id, user_id, operation) AS (
    SELECT 'access_log', call_id, user_id, operation FROM access_log
    UNION
    SELECT 'commands', cmd_id, actor_user_id, operation FROM commands
), senders AS (
    SELECT log_name, entry_id, r.user_id,
           CASE WHEN r.user_id IS NULL THEN 'Guest' ELSE u.role END AS role, operation
    FROM requests r
    LEFT JOIN users u ON u.user_id = r.user_id
)
SELECT *, coalesce(
    CASE WHEN operation IN ('user_context', 'my_profile', 'public_courses')
              THEN role IN ('Admin', 'Instructor', 'TA', 'Student', 'Guest')
         WHEN operation IN ('student_profile', 'view_attendance', 'edit_own_profile')
              THEN role IN ('Admin', 'Instructor', 'TA', 'Student')
         WHEN operation = 'view_grades' THEN role IN ('Admin', 'Instructor', 'Student')
         WHEN operation = 'record_attendance' THEN role IN ('Admin', 'Instructor', 'TA')
         WHEN operation IN ('insert_grade', 'publish_grade') THEN role IN ('Admin', 'Instructor')
         WHEN operation = 'account_profile' THEN role IN ('Admin', 'TA')
         WHEN operation = 'edit_student' THEN role IN ('Admin', 'Student')
         WHEN operation = 'request_role' THEN role IN ('TA', 'Student')
         WHEN operation IN ('list_users', 'list_pending', 'approve_request', 'deny_request', 'enroll_student',
                            'delete_student', 'delete_course', 'delete_user', 'delete_instructor')
              THEN role = 'Admin'
    END, false) AS allowed
FROM senders
