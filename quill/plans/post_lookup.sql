-- Requests resolved to the latest copy of the post whose id ends the trimmed ref.
WITH req AS (SELECT request_id,
       CASE WHEN regexp_full_match(regexp_extract(regexp_replace(ref, '^\s+|\s+$', '', 'g'), '[^/]*$'), '[0-9]+')
            THEN TRY_CAST(regexp_extract(regexp_replace(ref, '^\s+|\s+$', '', 'g'), '[^/]*$') AS BIGINT) END AS pid
       FROM profile_requests),
latest AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY collected_at DESC) AS rn FROM posts) WHERE rn = 1)
SELECT req.request_id, latest.id IS NOT NULL AS found, latest.id AS statusID,
       latest.author.screen_name AS "user", latest.text AS status
FROM req LEFT JOIN latest ON req.pid = latest.id
