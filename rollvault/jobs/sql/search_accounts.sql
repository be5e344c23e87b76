WITH shown AS (
    SELECT user_id,
           coalesce(role, 'null') AS role_label,
           coalesce(clearance_level::VARCHAR, 'null') AS clearance_label,
           coalesce(student_id::VARCHAR, '-') AS student_label,
           coalesce(instructor_id::VARCHAR, '-') AS instructor_label
    FROM users
)
SELECT search_text, shown.*
FROM shown, (VALUES ('ADMIN'), ('ta'), ('Null'), ('-'), ('12')) searches(search_text)
WHERE list_bool_or(list_transform(
    [user_id::VARCHAR, role_label, clearance_label, student_label, instructor_label],
    lambda cell: contains(lower(cell), lower(search_text))))
