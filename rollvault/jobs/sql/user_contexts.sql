-- The account behind each context call.
SELECT DISTINCT call_id, user_id, role, clearance_level, student_id, instructor_id
FROM access_log
JOIN users USING (user_id)
WHERE operation = 'user_context'
