-- First ten lines by file then line number.
SELECT CAST(row_number() OVER (ORDER BY log_file, line_no) AS INTEGER) AS rank, log_file, line_no, line
FROM weblog_lines ORDER BY log_file, line_no LIMIT 10
