-- Length of each line in code points.
SELECT log_file, line_no, CAST(length(line) AS INTEGER) AS length FROM weblog_lines
