-- Lines mentioning jpg in any letter case.
SELECT log_file, line_no, line FROM weblog_lines WHERE contains(lower(line), 'jpg')
