-- Latest collected copy of each post id.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY collected_at DESC) AS rn FROM posts) WHERE rn = 1
