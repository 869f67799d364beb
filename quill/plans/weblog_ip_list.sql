-- Leftmost IPv4-looking substring of each line, or the no-address text.
SELECT log_file, line_no,
       CASE WHEN regexp_matches(line, '(\d{1,3}\.){3}\d{1,3}')
            THEN regexp_extract(line, '(\d{1,3}\.){3}\d{1,3}', 0) ELSE 'No IP address found!' END AS ip
FROM weblog_lines
