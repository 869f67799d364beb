-- Every address of each user's valid rows, duplicates kept, sorted.
WITH t AS (SELECT string_split(line, ' ') AS tok FROM weblog_lines),
v AS (SELECT tok[1] AS ip, CAST(tok[3] AS BIGINT) AS user_id FROM t
      WHERE len(tok) >= 3 AND regexp_full_match(tok[3], '[0-9]+') AND TRY_CAST(tok[3] AS BIGINT) IS NOT NULL)
SELECT user_id, list_sort(list(ip)) AS ips FROM v GROUP BY user_id
