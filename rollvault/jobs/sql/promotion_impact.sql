-- What each requester could read under the requested role, less what they can read now.
WITH marks AS (
    SELECT student_id, course_id, clearance_level, count(*) AS n
    FROM attendance JOIN student USING (student_id)
    GROUP BY ALL
), assigned AS (
    SELECT DISTINCT ta_user_id, course_id FROM ta_course
), cases AS (
    SELECT r.request_id, u.user_id, r.requested_role, u.clearance_level, u.student_id,
           unnest([u.role, r.requested_role]) AS role, unnest([-1, 1]) AS sign
    FROM role_requests r
    JOIN users u USING (user_id)
    WHERE r.status = 'Pending' AND r.requested_role IN ('Admin', 'Instructor', 'TA', 'Student', 'Guest')
), counted AS (
    SELECT request_id, user_id, requested_role, sign,
           CASE WHEN role IN ('Admin', 'Instructor')
                     THEN (SELECT count(*) FROM student s WHERE s.clearance_level <= c.clearance_level)
                WHEN role = 'TA'
                     THEN (SELECT count(DISTINCT s.student_id)
                           FROM assigned t JOIN enrollment USING (course_id) JOIN student s USING (student_id)
                           WHERE t.ta_user_id = c.user_id AND s.clearance_level <= c.clearance_level)
                WHEN role = 'Student'
                     THEN (SELECT count(*) FROM student s
                           WHERE s.student_id = c.student_id AND s.clearance_level <= c.clearance_level)
           END AS profiles,
           CASE WHEN role IN ('Admin', 'Instructor')
                     THEN (SELECT sum(n) FROM marks m WHERE m.clearance_level <= c.clearance_level)
                WHEN role = 'TA'
                     THEN (SELECT sum(n) FROM assigned t JOIN marks m USING (course_id)
                           WHERE t.ta_user_id = c.user_id AND m.clearance_level <= c.clearance_level)
                WHEN role = 'Student'
                     THEN (SELECT sum(n) FROM marks m
                           WHERE m.student_id = c.student_id AND m.clearance_level <= c.clearance_level)
           END AS mark_count,
           CASE WHEN role IN ('Admin', 'Instructor') THEN (SELECT count(*) FROM grades)
                WHEN role = 'Student'
                     THEN (SELECT count(*) FROM grades g WHERE g.student_id = c.student_id AND g.is_published)
           END AS grade_count
    FROM cases c
)
SELECT request_id, user_id, requested_role,
       coalesce(sum(sign * profiles), 0)::BIGINT AS profiles_gained,
       coalesce(sum(sign * mark_count), 0)::BIGINT AS marks_gained,
       coalesce(sum(sign * grade_count), 0)::BIGINT AS grades_gained
FROM counted
GROUP BY request_id, user_id, requested_role
