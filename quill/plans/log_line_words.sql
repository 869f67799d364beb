-- Each line without trailing spaces, split at every single space.
SELECT log_file, line_no, string_split(rtrim(line, ' '), ' ') AS words FROM weblog_lines
