-- Assignments without a mark since they were made, and the students that only they reach.
WITH assigned AS (
    SELECT ta_user_id, course_id, min(assign_date) AS assigned_at
    FROM ta_course
    WHERE ta_user_id IN (SELECT user_id FROM users WHERE role = 'TA')
    GROUP BY ta_user_id, course_id
), reached AS (
    SELECT ta_user_id, course_id, student_id, count(*) OVER (PARTITION BY ta_user_id, student_id) AS ways
    FROM assigned
    JOIN (SELECT DISTINCT student_id, course_id FROM enrollment) USING (course_id)
)
SELECT t.ta_user_id, t.course_id, t.assigned_at, count(r.student_id) AS enrolled_students,
       count(*) FILTER (r.ways = 1) AS students_only_here
FROM assigned t
LEFT JOIN reached r USING (ta_user_id, course_id)
WHERE NOT EXISTS (
    SELECT 1 FROM attendance a
    WHERE a.recorded_by_user_id = t.ta_user_id AND a.course_id = t.course_id
      AND a.date_recorded >= t.assigned_at
)
GROUP BY ALL
