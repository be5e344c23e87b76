-- The state of every student and course that is enrolled or graded.
WITH latest AS (
    SELECT student_id, course_id, grade_id, is_published, count(*) OVER pair AS grade_count
    FROM grades
    WINDOW pair AS (PARTITION BY student_id, course_id)
    QUALIFY row_number() OVER (pair ORDER BY date_entered DESC, grade_id DESC) = 1
)
SELECT student_id, course_id, coalesce(grade_count, 0) AS grade_count, grade_id AS latest_grade_id,
       CASE WHEN enrolled IS NULL THEN 'not_enrolled'
            WHEN grade_id IS NULL THEN 'ungraded'
            WHEN NOT is_published THEN 'unpublished'
            ELSE 'published' END AS pair_state
FROM (SELECT DISTINCT student_id, course_id, true AS enrolled FROM enrollment)
FULL JOIN latest USING (student_id, course_id)
