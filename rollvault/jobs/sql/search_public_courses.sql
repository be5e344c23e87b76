-- The courses that show each default search text in one of their public cells.
WITH searched AS (
    SELECT unnest(['50% LAB', 'ÉTUDE', '<b>', 'tidal ', '']) AS search_text,
           course_id, course_name, public_info
    FROM course
)
SELECT *
FROM searched
WHERE contains(course_id::TEXT, lower(search_text))
   OR contains(lower(course_name), lower(search_text))
   OR contains(lower(public_info), lower(search_text))
