-- Courses with at least three grade rows but only one or two graded students.
SELECT course_id, count(*) AS records_count,
       count(DISTINCT student_id) FILTER (grade_value_encrypted IS NOT NULL) AS student_count,
       count(grade_value_encrypted) FILTER (NOT is_published) AS unpublished_count
FROM grades
GROUP BY course_id
HAVING records_count >= 3 AND student_count IN (1, 2)
