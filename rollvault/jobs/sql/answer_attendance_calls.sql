-- The marks that each attendance call may return, found by testing every distinct request on every mark.
WITH calls AS (
    SELECT DISTINCT c.call_id,
           CASE WHEN u.role IS NULL THEN 'role_denied'
                WHEN u.role = 'Student' AND u.student_id IS NULL THEN 'not_linked'
                ELSE 'answered' END AS outcome,
           {'clearance': u.clearance_level,
            'ta': CASE WHEN u.role = 'TA' THEN u.user_id END,
            'student': CASE WHEN u.role = 'Student' THEN u.student_id
                            WHEN student_arg SIMILAR TO '[0-9]{1,18}' THEN student_arg::BIGINT END,
            'course': CASE WHEN course_arg SIMILAR TO '[0-9]{1,18}' THEN course_arg::BIGINT END} AS request
    FROM access_log c
    LEFT JOIN users u ON u.user_id = c.user_id AND u.role IN ('Admin', 'Instructor', 'TA', 'Student')
    WHERE c.operation = 'view_attendance'
), marks AS (
    SELECT a.student_id, a.course_id, s.clearance_level, count(*) AS row_count,
           count(*) FILTER (a.status) AS present_count, max(a.attendance_id) AS top_id
    FROM attendance a
    JOIN student s USING (student_id)
    GROUP BY ALL
), answers AS (
    SELECT request, sum(row_count) AS row_count, sum(present_count) AS present_count, max(top_id) AS top_id
    FROM (SELECT DISTINCT request FROM calls)
    JOIN marks m ON m.clearance_level <= request.clearance
                AND m.student_id = coalesce(request.student, m.student_id)
                AND m.course_id = coalesce(request.course, m.course_id)
    LEFT JOIN (SELECT DISTINCT ta_user_id, course_id FROM ta_course) t
           ON t.ta_user_id = request.ta AND t.course_id = m.course_id
    WHERE request.ta IS NOT DISTINCT FROM t.ta_user_id
    GROUP BY request
)
SELECT call_id, outcome,
       CASE WHEN outcome = 'answered' THEN coalesce(row_count, 0)::BIGINT END AS row_count,
       CASE WHEN outcome = 'answered' THEN coalesce(present_count, 0)::BIGINT END AS present_count,
       CASE WHEN outcome = 'answered' THEN top_id END AS top_attendance_id
FROM calls c
LEFT JOIN answers a ON a.request IS NOT DISTINCT FROM c.request
