-- Stored marks with the first rule for recording that they break.
SELECT a.attendance_id, a.student_id, a.course_id, a.recorded_by_user_id,
       CASE WHEN a.recorded_by_user_id IS NULL THEN 'no_recorder'
            WHEN u.user_id IS NULL THEN 'role_denied'
            WHEN a.student_id NOT IN (SELECT student_id FROM student) THEN 'student_not_found'
            WHEN a.course_id NOT IN (SELECT course_id FROM course) THEN 'course_not_found'
            WHEN u.role = 'TA' AND t.course_id IS NULL THEN 'ta_not_assigned'
            WHEN e.course_id IS NULL THEN 'not_enrolled'
       END AS finding
FROM attendance a
LEFT JOIN users u ON u.user_id = a.recorded_by_user_id AND u.role IN ('Admin', 'Instructor', 'TA')
LEFT JOIN (SELECT DISTINCT ta_user_id, course_id FROM ta_course) t
       ON t.ta_user_id = u.user_id AND t.course_id = a.course_id
LEFT JOIN (SELECT DISTINCT student_id, course_id FROM enrollment) e
       ON e.student_id = a.student_id AND e.course_id = a.course_id
WHERE finding IS NOT NULL
