-- Pairs of rosters with at least three students and a Jaccard similarity of at least 0.8.
WITH members AS (
    SELECT course_id, student_id, count(*) OVER (PARTITION BY course_id) AS size
    FROM (SELECT DISTINCT course_id, student_id FROM enrollment)
    QUALIFY size >= 3
), pairs AS (
    SELECT a.course_id AS course_a, b.course_id AS course_b, count(*) AS shared,
           a.size + b.size - count(*) AS either
    FROM members a
    JOIN members b ON b.student_id = a.student_id AND b.course_id > a.course_id
    GROUP BY a.course_id, b.course_id, a.size, b.size
)
SELECT course_a, course_b, shared AS shared_students, either - shared AS differing_students,
       shared / either AS similarity
FROM pairs
WHERE 5 * shared >= 4 * either
