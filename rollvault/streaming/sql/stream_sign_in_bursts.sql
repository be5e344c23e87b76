-- Addresses with at least ten attempts in a ten-minute window; windows start every five minutes.
WITH windowed AS (
    SELECT client_addr, attempt_id,
           nullif(lower(regexp_replace(username, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), '') AS name,
           time_bucket(INTERVAL 5 MINUTE, attempted_at) - to_minutes(unnest([0, 5])) AS window_start
    FROM sign_ins
    WHERE client_addr IS NOT NULL
)
SELECT client_addr, window_start, count(DISTINCT attempt_id) AS attempts,
       count(DISTINCT name) AS distinct_names
FROM windowed
GROUP BY client_addr, window_start
HAVING attempts >= 10
