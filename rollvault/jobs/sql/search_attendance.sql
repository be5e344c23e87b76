-- The marks within clearance 5 that show each default search text in one of their cells.
WITH shown AS (
    SELECT attendance_id, student_id, course_id,
           CASE WHEN status THEN 'Present' ELSE 'Absent' END AS status_label,
           strftime(date_recorded, '%a, %d %b %Y %H:%M:%S GMT') AS date_label,
           coalesce(recorded_by_user_id::TEXT, '-') AS recorder_label,
           unnest(['ABSENT', 'feb 2025 09:', '-', '404']) AS search_text
    FROM attendance
    WHERE student_id IN (SELECT student_id FROM student WHERE clearance_level <= 5)
), cells AS (
    SELECT *, unnest([attendance_id::TEXT, student_id::TEXT, course_id::TEXT,
                      status_label, date_label, recorder_label]) AS cell
    FROM shown
)
SELECT DISTINCT search_text, attendance_id, status_label, date_label, recorder_label
FROM cells
WHERE contains(lower(cell), lower(search_text))
