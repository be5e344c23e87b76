-- Students connected by an email, or a name with birth date, that at most 20 of them hold.
WITH RECURSIVE cleaned AS (
    SELECT student_id, dob,
           lower(regexp_replace(email, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS email,
           lower(regexp_replace(full_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS name
    FROM student
), held AS (
    SELECT *
    FROM (SELECT student_id, [email] AS value FROM cleaned WHERE email <> ''
          UNION ALL
          SELECT student_id, [name, dob::TEXT] FROM cleaned WHERE name <> '' AND dob IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY value) BETWEEN 2 AND 20
), links AS (
    SELECT a.student_id, b.student_id AS other FROM held a JOIN held b USING (value)
), connected AS (
    SELECT student_id, other FROM links
    UNION
    SELECT c.student_id, l.other FROM connected c JOIN links l ON l.student_id = c.other
)
SELECT c.student_id, min(c.other) AS cluster_id, count(*) AS cluster_size,
       coalesce(bool_or(o.clearance_level > s.clearance_level), false) AS underprotected
FROM connected c
JOIN student s ON s.student_id = c.student_id
JOIN student o ON o.student_id = c.other
GROUP BY c.student_id
