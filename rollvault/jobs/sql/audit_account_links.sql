-- Each way in which an account's role, clearance and links do not fit together.
WITH findings AS (
    SELECT u.user_id, u.role, unnest([
        CASE WHEN u.role = 'Student' AND s.student_id IS NULL THEN 'no_student' END,
        CASE WHEN u.role = 'Instructor' AND i.instructor_id IS NULL THEN 'no_instructor' END,
        CASE WHEN u.role IN ('Admin', 'Instructor', 'TA') AND u.student_id IS NOT NULL
             THEN 'staff_with_student_link' END,
        CASE WHEN EXISTS (SELECT 1 FROM users o WHERE o.student_id = u.student_id AND o.user_id <> u.user_id)
             THEN 'shared_student' END,
        CASE WHEN u.role = 'Student' AND u.clearance_level < s.clearance_level THEN 'below_own_record' END,
        CASE WHEN usual.role IS NOT NULL AND u.clearance_level IS DISTINCT FROM usual.level
             THEN 'unusual_clearance' END
    ]) AS finding
    FROM users u
    LEFT JOIN student s ON s.student_id = u.student_id
    LEFT JOIN instructor i ON i.instructor_id = u.instructor_id
    LEFT JOIN (VALUES ('Admin', 5), ('Instructor', 3), ('TA', 2), ('Student', 2), ('Guest', 1))
        AS usual (role, level) ON usual.role = u.role
)
SELECT * FROM findings WHERE finding IS NOT NULL
