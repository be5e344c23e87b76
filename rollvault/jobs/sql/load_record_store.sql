-- Rows per table and load outcome. A foreign key must name a row that was itself loaded.
WITH judged_student AS (
    SELECT student_id AS id,
           CASE WHEN full_name IS NULL OR email IS NULL OR clearance_level IS NULL
                     OR greatest(length(full_name), length(email), length(department)) > 100 THEN 'bad_value'
                ELSE 'loaded' END AS outcome
    FROM student
), judged_instructor AS (
    SELECT instructor_id AS id,
           CASE WHEN full_name IS NULL OR email IS NULL OR clearance_level IS NULL
                     OR greatest(length(full_name), length(email)) > 100 THEN 'bad_value'
                ELSE 'loaded' END AS outcome
    FROM instructor
), students AS (
    SELECT id FROM judged_student WHERE outcome = 'loaded'
), instructors AS (
    SELECT id FROM judged_instructor WHERE outcome = 'loaded'
), judged_course AS (
    SELECT course_id AS id,
           CASE WHEN course_name IS NULL OR length(course_name) > 100 THEN 'bad_value'
                WHEN instructor_id IS NOT NULL AND instructor_id NOT IN (FROM instructors) THEN 'orphan'
                ELSE 'loaded' END AS outcome
    FROM course
), judged_users AS (
    SELECT user_id AS id,
           CASE WHEN role IS NULL OR role NOT IN ('Admin', 'Instructor', 'TA', 'Student', 'Guest')
                     OR clearance_level IS NULL
                     OR greatest(length(full_name), length(email)) > 100 THEN 'bad_value'
                WHEN student_id IS NOT NULL AND student_id NOT IN (FROM students) THEN 'orphan'
                WHEN instructor_id IS NOT NULL AND instructor_id NOT IN (FROM instructors) THEN 'orphan'
                ELSE 'loaded' END AS outcome
    FROM users
), courses AS (
    SELECT id FROM judged_course WHERE outcome = 'loaded'
), accounts AS (
    SELECT id FROM judged_users WHERE outcome = 'loaded'
), judged (table_name, outcome) AS (
    SELECT 'student', outcome FROM judged_student
    UNION ALL SELECT 'instructor', outcome FROM judged_instructor
    UNION ALL SELECT 'course', outcome FROM judged_course
    UNION ALL SELECT 'users', outcome FROM judged_users
    UNION ALL
    SELECT 'enrollment',
           CASE WHEN enrollment_id > min(enrollment_id) OVER (PARTITION BY student_id, course_id)
                     THEN 'duplicate_key'
                WHEN student_id NOT IN (FROM students) OR course_id NOT IN (FROM courses) THEN 'orphan'
                ELSE 'loaded' END
    FROM enrollment
    UNION ALL
    SELECT 'ta_course',
           CASE WHEN assignment_id > min(assignment_id) OVER (PARTITION BY ta_user_id, course_id)
                     THEN 'duplicate_key'
                WHEN ta_user_id NOT IN (FROM accounts) OR course_id NOT IN (FROM courses) THEN 'orphan'
                ELSE 'loaded' END
    FROM ta_course
    UNION ALL
    SELECT 'grades',
           CASE WHEN student_id NOT IN (FROM students) OR course_id NOT IN (FROM courses) THEN 'orphan'
                ELSE 'loaded' END
    FROM grades
    UNION ALL
    SELECT 'attendance',
           CASE WHEN student_id NOT IN (FROM students) OR course_id NOT IN (FROM courses) THEN 'orphan'
                WHEN recorded_by_user_id IS NOT NULL AND recorded_by_user_id NOT IN (FROM accounts)
                     THEN 'orphan'
                ELSE 'loaded' END
    FROM attendance
    UNION ALL
    SELECT 'role_requests',
           CASE WHEN greatest(length(r."current_role"), length(requested_role)) > 50 OR length(reason) > 255
                     OR status NOT IN ('Pending', 'Approved', 'Denied') THEN 'bad_value'
                WHEN user_id NOT IN (FROM accounts) THEN 'orphan'
                ELSE 'loaded' END
    FROM role_requests r
)
SELECT table_name, outcome, count(*) AS row_count
FROM judged
GROUP BY table_name, outcome
