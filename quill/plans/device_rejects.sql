-- Device lines that fail, with the first failing rule.
WITH d AS (SELECT device_file, line_no, line, substr(line, 20, 1) AS dl FROM device_lines),
s AS (SELECT *, CASE WHEN length(line) >= 20 THEN string_split(rtrim(line, dl), dl) END AS f FROM d),
c AS (SELECT *, CASE WHEN len(f) = 14 AND regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN try_strptime(f[1], '%Y-%m-%d:%H:%M:%S') END AS ts FROM s),
r AS (SELECT *, CASE WHEN length(line) < 20 THEN 'short_line'
                     WHEN len(f) <> 14 THEN 'field_count'
                     WHEN ts IS NULL THEN 'bad_time'
                     WHEN NOT (regexp_full_match(f[13], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                           AND regexp_full_match(f[14], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) THEN 'bad_number' END AS reason FROM c)
SELECT device_file, line_no, line, reason FROM r WHERE reason IS NOT NULL
