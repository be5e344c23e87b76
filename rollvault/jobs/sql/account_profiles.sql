-- The answer to each call for the caller's own account profile.
SELECT DISTINCT c.call_id, CASE WHEN u.user_id IS NULL THEN 'role_denied' ELSE 'shown' END AS outcome,
       u.user_id, u.role, u.clearance_level, u.full_name, u.email
FROM access_log c
LEFT JOIN users u ON u.user_id = c.user_id AND u.role IN ('Admin', 'TA')
WHERE c.operation = 'account_profile'
