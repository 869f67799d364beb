-- Valid requests per hour of the time written between '[' and ']'.
WITH t AS (SELECT line, string_split(line, ' ') AS tok FROM weblog_lines),
v AS (SELECT line FROM t
      WHERE len(tok) >= 3 AND regexp_full_match(tok[3], '[0-9]+') AND TRY_CAST(tok[3] AS BIGINT) IS NOT NULL),
ts AS (SELECT try_strptime(regexp_extract(line, '\[([^\]]*)\]', 1), '%d/%b/%Y:%H:%M:%S %z') AS ts FROM v)
SELECT CAST(date_trunc('hour', ts) AS TIMESTAMP) AS hour_start, CAST(count(*) AS BIGINT) AS requests
FROM ts WHERE ts IS NOT NULL GROUP BY ALL
