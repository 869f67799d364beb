-- Valid web-log rows counted per numeric user id.
WITH t AS (SELECT string_split(line, ' ') AS tok FROM weblog_lines),
v AS (SELECT CAST(tok[3] AS BIGINT) AS user_id FROM t
      WHERE len(tok) >= 3 AND regexp_full_match(tok[3], '[0-9]+') AND TRY_CAST(tok[3] AS BIGINT) IS NOT NULL)
SELECT user_id, CAST(count(*) AS BIGINT) AS hits FROM v GROUP BY user_id
