-- Number of users per distinct request count.
WITH t AS (SELECT string_split(line, ' ') AS tok FROM weblog_lines),
v AS (SELECT CAST(tok[3] AS BIGINT) AS user_id FROM t
      WHERE len(tok) >= 3 AND regexp_full_match(tok[3], '[0-9]+') AND TRY_CAST(tok[3] AS BIGINT) IS NOT NULL),
h AS (SELECT user_id, count(*) AS hits FROM v GROUP BY user_id)
SELECT CAST(hits AS BIGINT) AS hits, CAST(count(*) AS BIGINT) AS users FROM h GROUP BY hits
