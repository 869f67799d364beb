-- Newest line per account: greatest modified (null lowest), then path, then line number.
WITH f AS (SELECT path, string_split(content, chr(10)) AS ls FROM account_files),
i AS (SELECT path, ls, unnest(range(1, len(ls) + 1)) AS i FROM f),
l AS (SELECT path, CAST(i AS INTEGER) AS line_no,
             CASE WHEN suffix(ls[i], chr(13)) THEN left(ls[i], length(ls[i]) - 1) ELSE ls[i] END AS line FROM i),
p AS (SELECT path, line_no, string_split(line, ',') AS fields FROM l WHERE line <> ''),
acc AS (SELECT path, line_no, CAST(trim(fields[1], ' ') AS BIGINT) AS account_id,
       fields[4] AS first_name, fields[5] AS last_name, fields[9] AS postal_code, fields
  FROM p WHERE len(fields) >= 9 AND regexp_full_match(trim(fields[1], ' '), '[0-9]+')
   AND TRY_CAST(trim(fields[1], ' ') AS BIGINT) IS NOT NULL),
t AS (SELECT string_split(line, ' ') AS tok FROM weblog_lines),
v AS (SELECT tok[1] AS ip, CAST(tok[3] AS BIGINT) AS user_id FROM t
      WHERE len(tok) >= 3 AND regexp_full_match(tok[3], '[0-9]+') AND TRY_CAST(tok[3] AS BIGINT) IS NOT NULL),
m AS (SELECT *, try_strptime(fields[12], '%Y-%m-%d %H:%M:%S') AS modified FROM acc),
r AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY modified DESC NULLS LAST, path DESC, line_no DESC) AS rn FROM m)
SELECT account_id, first_name, last_name, postal_code, modified, path FROM r WHERE rn = 1
