-- Valid web-log rows: token 0 as the address, token 2 (ASCII digits) as the user id.
WITH t AS (SELECT log_file, line_no, string_split(line, ' ') AS tok FROM weblog_lines)
SELECT log_file, line_no, tok[1] AS ip, CAST(tok[3] AS BIGINT) AS user_id
FROM t
WHERE len(tok) >= 3 AND regexp_full_match(tok[3], '[0-9]+') AND TRY_CAST(tok[3] AS BIGINT) IS NOT NULL
