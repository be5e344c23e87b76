-- A verdict for each pending request, and the account's earlier denials.
SELECT r.request_id, r.user_id, r.requested_role,
       CASE WHEN u.user_id IS NULL THEN 'no_account'
            WHEN r.requested_role NOT IN ('TA', 'Instructor', 'Admin') THEN 'invalid_role'
            WHEN u.role = r.requested_role THEN 'already_held'
            WHEN u.role IS DISTINCT FROM r."current_role" THEN 'outdated'
            WHEN bool_or(e.status = 'Pending' AND e.requested_role = r.requested_role) THEN 'repeated'
            ELSE 'ready' END AS verdict,
       count(*) FILTER (e.status = 'Denied') AS earlier_denials
FROM role_requests r
LEFT JOIN users u ON u.user_id = r.user_id
LEFT JOIN role_requests e
       ON e.user_id = r.user_id AND (e.request_date, e.request_id) < (r.request_date, r.request_id)
WHERE r.status = 'Pending'
GROUP BY r.request_id, r.user_id, r.requested_role, r."current_role", u.user_id, u.role
