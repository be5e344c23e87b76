-- The grades that each grade call may return.
WITH answers AS (
    SELECT u.user_id, count(g.grade_id) AS row_count,
           count(*) FILTER (NOT g.is_published) AS unpublished_count, max(g.grade_id) AS top_grade_id
    FROM users u
    LEFT JOIN grades g ON u.role <> 'Student' OR (g.is_published AND g.student_id = u.student_id)
    WHERE u.role IN ('Admin', 'Instructor') OR (u.role = 'Student' AND u.student_id IS NOT NULL)
    GROUP BY u.user_id
)
SELECT DISTINCT c.call_id,
       CASE WHEN a.user_id IS NOT NULL THEN 'answered'
            WHEN u.role = 'Student' THEN 'not_linked'
            ELSE 'role_denied' END AS outcome,
       a.row_count, a.unpublished_count, a.top_grade_id
FROM access_log c
LEFT JOIN users u ON u.user_id = c.user_id
LEFT JOIN answers a ON a.user_id = c.user_id
WHERE c.operation = 'view_grades'
