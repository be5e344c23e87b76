-- Foreign keys that are not null and name no row of their parent table.
WITH links (table_name, row_id, column_name, parent_table, missing_id) AS (
    SELECT 'course', course_id, 'instructor_id', 'instructor', instructor_id FROM course
    UNION ALL SELECT 'enrollment', enrollment_id, 'student_id', 'student', student_id FROM enrollment
    UNION ALL SELECT 'enrollment', enrollment_id, 'course_id', 'course', course_id FROM enrollment
    UNION ALL SELECT 'users', user_id, 'student_id', 'student', student_id FROM users
    UNION ALL SELECT 'users', user_id, 'instructor_id', 'instructor', instructor_id FROM users
    UNION ALL SELECT 'ta_course', assignment_id, 'ta_user_id', 'users', ta_user_id FROM ta_course
    UNION ALL SELECT 'ta_course', assignment_id, 'course_id', 'course', course_id FROM ta_course
    UNION ALL SELECT 'grades', grade_id, 'student_id', 'student', student_id FROM grades
    UNION ALL SELECT 'grades', grade_id, 'course_id', 'course', course_id FROM grades
    UNION ALL SELECT 'attendance', attendance_id, 'student_id', 'student', student_id FROM attendance
    UNION ALL SELECT 'attendance', attendance_id, 'course_id', 'course', course_id FROM attendance
    UNION ALL SELECT 'attendance', attendance_id, 'recorded_by_user_id', 'users', recorded_by_user_id
              FROM attendance
    UNION ALL SELECT 'role_requests', request_id, 'user_id', 'users', user_id FROM role_requests
), parents (name, id) AS (
    SELECT 'student', student_id FROM student
    UNION ALL SELECT 'instructor', instructor_id FROM instructor
    UNION ALL SELECT 'course', course_id FROM course
    UNION ALL SELECT 'users', user_id FROM users
)
SELECT *
FROM links
WHERE missing_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM parents WHERE name = parent_table AND id = missing_id)
