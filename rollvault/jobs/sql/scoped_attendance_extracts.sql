-- The marks of each TA's courses and each student's own marks, within the account's clearance.
WITH in_scope AS (
    SELECT u.user_id, u.clearance_level, a.*
    FROM users u
    JOIN ta_course t ON t.ta_user_id = u.user_id
    JOIN attendance a ON a.course_id = t.course_id
    WHERE u.role = 'TA'
    UNION
    SELECT u.user_id, u.clearance_level, a.*
    FROM users u
    JOIN attendance a ON a.student_id = u.student_id
    WHERE u.role = 'Student'
)
SELECT m.* EXCLUDE (clearance_level)
FROM in_scope m
JOIN student s ON s.student_id = m.student_id AND s.clearance_level <= m.clearance_level
