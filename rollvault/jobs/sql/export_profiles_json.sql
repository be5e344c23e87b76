-- The profiles within clearance 3, which must come back from the export unchanged.
SELECT student_id, full_name, email, dob, department, clearance_level
FROM student
WHERE clearance_level <= 3
