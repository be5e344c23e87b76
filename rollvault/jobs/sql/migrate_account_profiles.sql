-- Account profiles after the nulls of staff accounts are filled by role.
WITH defaults (role, full_name, email) AS (
    VALUES ('Admin', 'Administrator', 'admin@uni.edu'),
           ('TA', 'Teaching Assistant', 'ta@uni.edu'),
           ('Instructor', 'Instructor', 'instructor@uni.edu')
)
SELECT u.user_id, u.role,
       coalesce(u.full_name, d.full_name) AS full_name,
       coalesce(u.email, d.email) AS email,
       d.role IS NOT NULL AND (u.full_name IS NULL OR u.email IS NULL) AS changed
FROM users u
LEFT JOIN defaults d ON d.role = u.role
