-- Days on which one or two students' grades join a course that already has a released average.
WITH days AS (
    SELECT course_id, date_entered::DATE AS release_date, count(*) AS rows_added,
           count(DISTINCT student_id) FILTER (grade_value_encrypted IS NOT NULL) AS students_exposed
    FROM grades
    GROUP BY course_id, release_date
)
SELECT d.course_id, d.release_date, count(*) AS rows_before, d.rows_added, d.students_exposed
FROM days d
JOIN grades g ON g.course_id = d.course_id AND g.date_entered::DATE < d.release_date
WHERE d.students_exposed IN (1, 2)
GROUP BY ALL
HAVING rows_before >= 3
