-- The marks that an instructor with clearance 3 sees.
SELECT *
FROM attendance
WHERE student_id IN (SELECT student_id FROM student WHERE clearance_level <= 3)
ORDER BY attendance_id DESC
