-- All accounts without credentials.
SELECT user_id, role, clearance_level, student_id, instructor_id
FROM users
ORDER BY user_id
