-- Calls whose cached role or clearance is not the account's.
SELECT DISTINCT c.call_id, c.user_id, c.session_role,
       CASE WHEN c.user_id IS NULL THEN 'Guest' ELSE u.role END AS stored_role,
       c.session_clearance,
       CASE WHEN c.user_id IS NULL THEN 1 ELSE u.clearance_level END AS stored_clearance,
       CASE WHEN c.user_id IS NOT NULL AND u.user_id IS NULL THEN 'unknown_account'
            WHEN c.session_role IS DISTINCT FROM stored_role THEN 'role_differs'
            WHEN c.session_clearance > stored_clearance THEN 'clearance_higher'
            WHEN c.session_clearance IS DISTINCT FROM stored_clearance THEN 'clearance_differs'
       END AS finding
FROM access_log c
LEFT JOIN users u ON u.user_id = c.user_id
WHERE finding IS NOT NULL
