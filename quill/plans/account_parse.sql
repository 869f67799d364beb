-- Account lines: at least nine comma fields and an all-digit id (trimmed of spaces).
WITH f AS (SELECT path, string_split(content, chr(10)) AS ls FROM account_files),
i AS (SELECT path, ls, unnest(range(1, len(ls) + 1)) AS i FROM f),
l AS (SELECT path, CAST(i AS INTEGER) AS line_no,
             CASE WHEN suffix(ls[i], chr(13)) THEN left(ls[i], length(ls[i]) - 1) ELSE ls[i] END AS line FROM i),
p AS (SELECT path, line_no, string_split(line, ',') AS fields FROM l WHERE line <> '')
SELECT path, line_no, CAST(trim(fields[1], ' ') AS BIGINT) AS account_id,
       fields[4] AS first_name, fields[5] AS last_name, fields[9] AS postal_code, fields
FROM p
WHERE len(fields) >= 9 AND regexp_full_match(trim(fields[1], ' '), '[0-9]+')
  AND TRY_CAST(trim(fields[1], ' ') AS BIGINT) IS NOT NULL
