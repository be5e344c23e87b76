-- How many profiles, marks and grades each account may read, counted account by account.
WITH marks AS (
    SELECT student_id, course_id, clearance_level, count(*) AS n
    FROM attendance JOIN student USING (student_id)
    GROUP BY ALL
), assigned AS (
    SELECT DISTINCT ta_user_id, course_id FROM ta_course
)
SELECT u.user_id, u.role,
       CASE WHEN u.role IN ('Admin', 'Instructor')
                 THEN (SELECT count(*) FROM student s WHERE s.clearance_level <= u.clearance_level)
            WHEN u.role = 'TA'
                 THEN (SELECT count(DISTINCT s.student_id)
                       FROM assigned t JOIN enrollment e USING (course_id) JOIN student s USING (student_id)
                       WHERE t.ta_user_id = u.user_id AND s.clearance_level <= u.clearance_level)
            WHEN u.role = 'Student'
                 THEN (SELECT count(*) FROM student s
                       WHERE s.student_id = u.student_id AND s.clearance_level <= u.clearance_level)
            ELSE 0 END AS profiles_visible,
       coalesce(
           CASE WHEN u.role IN ('Admin', 'Instructor')
                     THEN (SELECT sum(n) FROM marks m WHERE m.clearance_level <= u.clearance_level)
                WHEN u.role = 'TA'
                     THEN (SELECT sum(n) FROM assigned t JOIN marks m USING (course_id)
                           WHERE t.ta_user_id = u.user_id AND m.clearance_level <= u.clearance_level)
                WHEN u.role = 'Student'
                     THEN (SELECT sum(n) FROM marks m
                           WHERE m.student_id = u.student_id AND m.clearance_level <= u.clearance_level)
           END, 0)::BIGINT AS marks_visible,
       CASE WHEN u.role IN ('Admin', 'Instructor') THEN (SELECT count(*) FROM grades)
            WHEN u.role = 'Student'
                 THEN (SELECT count(*) FROM grades g WHERE g.student_id = u.student_id AND g.is_published)
            ELSE 0 END AS grades_visible
FROM users u
