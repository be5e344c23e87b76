-- Every account's own profile, from the table that its role dictates.
SELECT u.user_id, u.role,
       CASE WHEN u.role = 'Guest' THEN 1 ELSE u.clearance_level END AS clearance_level,
       CASE WHEN u.role IN ('Admin', 'TA') THEN 'account'
            WHEN u.role = 'Instructor' THEN 'context'
            WHEN u.role = 'Guest' THEN 'guest'
            WHEN u.student_id IS NULL THEN 'not_linked'
            WHEN s.student_id IS NULL THEN 'none'
            ELSE 'student' END AS profile_source,
       CASE WHEN u.role IN ('Admin', 'TA') THEN u.full_name ELSE s.full_name END AS full_name,
       CASE WHEN u.role IN ('Admin', 'TA') THEN u.email ELSE s.email END AS email,
       s.dob, s.department
FROM users u
LEFT JOIN student s
       ON u.role = 'Student' AND s.student_id = u.student_id AND s.clearance_level <= u.clearance_level
WHERE u.role IN ('Admin', 'Instructor', 'TA', 'Student', 'Guest')
