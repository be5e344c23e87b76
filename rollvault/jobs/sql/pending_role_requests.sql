-- The numbered queue of pending requests, newest first.
SELECT request_id, user_id, r."current_role" AS role_at_request, requested_role, reason, request_date, status,
       row_number() OVER (ORDER BY request_date DESC, request_id DESC) AS queue_position
FROM role_requests r
WHERE status = 'Pending'
ORDER BY queue_position
