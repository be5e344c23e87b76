-- The dashboard's three headline counts.
SELECT 'users' AS metric, count(*) AS row_count FROM users
UNION ALL SELECT 'pending_requests', count(*) FROM role_requests WHERE status = 'Pending'
UNION ALL SELECT 'grades', count(*) FROM grades
