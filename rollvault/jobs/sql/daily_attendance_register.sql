-- The deciding mark of each student, course and day.
SELECT student_id, course_id, date_recorded::DATE AS class_date, attendance_id, status,
       count(*) OVER class AS marks, count(DISTINCT status) OVER class = 2 AS conflicting
FROM attendance
WINDOW class AS (PARTITION BY student_id, course_id, date_recorded::DATE)
QUALIFY row_number() OVER (class ORDER BY date_recorded DESC, attendance_id DESC) = 1
