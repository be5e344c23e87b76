-- Breaches of the value rules, for the columns that the source system does not already keep filled.
WITH cells (table_name, row_id, column_name, value, required, width) AS (
    SELECT 'student', student_id, 'full_name', full_name, true, 100 FROM student
    UNION ALL SELECT 'student', student_id, 'email', email, true, 100 FROM student
    UNION ALL SELECT 'student', student_id, 'department', department, false, 100 FROM student
    UNION ALL SELECT 'student', student_id, 'clearance_level', clearance_level::TEXT, true, NULL FROM student
    UNION ALL SELECT 'instructor', instructor_id, 'full_name', full_name, true, 100 FROM instructor
    UNION ALL SELECT 'instructor', instructor_id, 'email', email, true, 100 FROM instructor
    UNION ALL SELECT 'instructor', instructor_id, 'clearance_level', clearance_level::TEXT, true, NULL
              FROM instructor
    UNION ALL SELECT 'course', course_id, 'course_name', course_name, true, 100 FROM course
    UNION ALL SELECT 'users', user_id, 'role', role, true, 50 FROM users
    UNION ALL SELECT 'users', user_id, 'clearance_level', clearance_level::TEXT, true, NULL FROM users
    UNION ALL SELECT 'users', user_id, 'full_name', full_name, false, 100 FROM users
    UNION ALL SELECT 'users', user_id, 'email', email, false, 100 FROM users
    UNION ALL SELECT 'role_requests', request_id, 'current_role', r."current_role", true, 50
              FROM role_requests r
    UNION ALL SELECT 'role_requests', request_id, 'requested_role', requested_role, true, 50
              FROM role_requests
    UNION ALL SELECT 'role_requests', request_id, 'reason', reason, true, 255 FROM role_requests
    UNION ALL SELECT 'role_requests', request_id, 'status', status, true, 20 FROM role_requests
)
SELECT table_name, row_id, column_name, 'not_null' AS rule_name FROM cells WHERE required AND value IS NULL
UNION ALL
SELECT table_name, row_id, column_name, 'too_long' FROM cells WHERE length(value) > width
UNION ALL
SELECT table_name, row_id, column_name, 'not_allowed'
FROM cells
WHERE column_name = 'role' AND value NOT IN ('Admin', 'Instructor', 'TA', 'Student', 'Guest')
   OR column_name = 'status' AND value NOT IN ('Pending', 'Approved', 'Denied')
