-- Weekly attendance per course within clearance 3, for weeks with at least three students.
SELECT course_id, date_trunc('week', date_recorded)::DATE AS week_start,
       count(DISTINCT student_id) AS student_count, count(*) AS marks,
       count(*) FILTER (status) / count(*) AS present_rate
FROM attendance
JOIN student USING (student_id)
WHERE clearance_level <= 3
GROUP BY course_id, week_start
HAVING student_count >= 3
