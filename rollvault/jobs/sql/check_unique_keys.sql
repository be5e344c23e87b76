-- Ids and unique pairs that more than one row holds.
WITH keys (table_name, key_name, key_value) AS (
    SELECT 'student', 'id', student_id::TEXT FROM student
    UNION ALL SELECT 'instructor', 'id', instructor_id::TEXT FROM instructor
    UNION ALL SELECT 'course', 'id', course_id::TEXT FROM course
    UNION ALL SELECT 'enrollment', 'id', enrollment_id::TEXT FROM enrollment
    UNION ALL SELECT 'users', 'id', user_id::TEXT FROM users
    UNION ALL SELECT 'ta_course', 'id', assignment_id::TEXT FROM ta_course
    UNION ALL SELECT 'grades', 'id', grade_id::TEXT FROM grades
    UNION ALL SELECT 'attendance', 'id', attendance_id::TEXT FROM attendance
    UNION ALL SELECT 'role_requests', 'id', request_id::TEXT FROM role_requests
    UNION ALL SELECT 'commands', 'id', cmd_id::TEXT FROM commands
    UNION ALL SELECT 'access_log', 'id', call_id::TEXT FROM access_log
    UNION ALL SELECT 'sign_ins', 'id', attempt_id::TEXT FROM sign_ins
    UNION ALL SELECT 'enrollment', 'pair', student_id || ',' || course_id FROM enrollment
    UNION ALL SELECT 'ta_course', 'pair', ta_user_id || ',' || course_id FROM ta_course
)
SELECT table_name, key_name, key_value, count(*) AS row_count
FROM keys
GROUP BY table_name, key_name, key_value
HAVING count(*) > 1
