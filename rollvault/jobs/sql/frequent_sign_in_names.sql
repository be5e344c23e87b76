-- Usernames with at least one in 500 of the attempts that have a name.
WITH typed AS (
    SELECT DISTINCT attempt_id,
           lower(regexp_replace(username, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS username
    FROM sign_ins
)
SELECT username, count(*) AS attempts
FROM typed
WHERE username <> ''
GROUP BY username
QUALIFY 500 * count(*) >= sum(count(*)) OVER ()
