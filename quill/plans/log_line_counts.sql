-- All lines and the lines mentioning jpg.
SELECT CAST(count(*) AS BIGINT) AS total_lines,
       CAST(count(*) FILTER (WHERE contains(lower(line), 'jpg')) AS BIGINT) AS jpg_lines
FROM weblog_lines
