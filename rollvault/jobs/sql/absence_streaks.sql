-- Unbroken runs of at least three absent class days.
WITH days AS (
    SELECT student_id, course_id, date_recorded::DATE AS day,
           first(status ORDER BY date_recorded DESC, attendance_id DESC) AS present
    FROM attendance
    GROUP BY ALL
), runs AS (
    SELECT *, max(day) OVER (PARTITION BY student_id, course_id) AS final_day,
           row_number() OVER (PARTITION BY student_id, course_id ORDER BY day)
           - row_number() OVER (PARTITION BY student_id, course_id, present ORDER BY day) AS run
    FROM days
)
SELECT student_id, course_id, min(day) AS first_date, max(day) AS last_date, count(*) AS days_absent,
       max(day) = final_day AS ongoing
FROM runs
WHERE NOT present
GROUP BY student_id, course_id, final_day, run
HAVING count(*) >= 3
