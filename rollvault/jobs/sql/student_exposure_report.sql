-- The staff accounts that may read each student's profile, and their views of it.
WITH readers AS (
    SELECT s.student_id, u.user_id
    FROM student s
    JOIN users u ON u.role IN ('Admin', 'Instructor') AND u.clearance_level >= s.clearance_level
    UNION
    SELECT s.student_id, u.user_id
    FROM student s
    JOIN enrollment e ON e.student_id = s.student_id
    JOIN ta_course t ON t.course_id = e.course_id
    JOIN users u ON u.user_id = t.ta_user_id AND u.role = 'TA' AND u.clearance_level >= s.clearance_level
), calls AS (
    SELECT DISTINCT call_id, user_id, called_at,
           try_cast(regexp_extract(student_arg, '^[\s\v\x85\pZ]*([0-9]{1,18})[\s\v\x85\pZ]*$', 1) AS BIGINT)
               AS student_id
    FROM access_log
    WHERE operation = 'student_profile'
)
SELECT s.student_id, count(DISTINCT r.user_id) AS possible_readers,
       count(DISTINCT c.user_id) AS actual_readers, count(c.call_id) AS view_count,
       max(c.called_at) AS last_viewed_at
FROM student s
LEFT JOIN readers r ON r.student_id = s.student_id
LEFT JOIN calls c ON c.student_id = r.student_id AND c.user_id = r.user_id
GROUP BY s.student_id
