-- The answer to each call for a student profile.
WITH calls AS (
    SELECT DISTINCT c.call_id, u.user_id, u.role, u.clearance_level,
           CASE WHEN u.role = 'Student' THEN u.student_id
                ELSE try_cast(regexp_extract(student_arg, '^[\s\v\x85\pZ]*([0-9]{1,18})[\s\v\x85\pZ]*$', 1)
                              AS BIGINT) END AS target
    FROM access_log c
    LEFT JOIN users u ON u.user_id = c.user_id AND u.role IN ('Admin', 'Instructor', 'TA', 'Student')
    WHERE c.operation = 'student_profile'
), taught AS (
    SELECT DISTINCT ta_user_id, student_id FROM ta_course JOIN enrollment USING (course_id)
), judged AS (
    SELECT c.call_id, c.target,
           CASE WHEN c.role IS NULL THEN 'role_denied'
                WHEN c.target IS NULL AND c.role = 'Student' THEN 'not_linked'
                WHEN c.target IS NULL THEN 'bad_argument'
                WHEN c.role = 'TA' AND t.student_id IS NULL THEN 'not_in_ta_courses'
                WHEN s.clearance_level <= c.clearance_level THEN 'shown'
                ELSE 'no_row' END AS outcome
    FROM calls c
    LEFT JOIN taught t ON t.ta_user_id = c.user_id AND t.student_id = c.target
    LEFT JOIN student s ON s.student_id = c.target
)
SELECT j.call_id, j.outcome, s.student_id, s.full_name, s.email, s.dob, s.department, s.clearance_level
FROM judged j
LEFT JOIN student s ON s.student_id = CASE WHEN j.outcome = 'shown' THEN j.target END
