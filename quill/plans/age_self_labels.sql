-- Original posts stating an age from 15 to 54.
WITH o AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY collected_at DESC) AS rn FROM posts
  WHERE lang = 'en' AND is_retweet = false) WHERE rn = 1),
n AS (SELECT id AS statusID, author.screen_name AS "user",
             regexp_replace(replace(lower(text), '’', ''''), '\s+', ' ', 'g') AS norm FROM o WHERE text IS NOT NULL),
cand AS (SELECT statusID, "user", norm,
    unnest(list_distinct(regexp_extract_all(norm, 'i(?: am|''m) (?:a )?([0-9]{2}) ', 1))) AS a FROM n),
age AS (SELECT DISTINCT statusID, "user", CAST(a AS INTEGER) AS category FROM cand
  WHERE CAST(a AS INTEGER) BETWEEN 15 AND 54
    AND regexp_matches(norm, '(^|[^\p{L}\p{N}_])i( am|''m) (' || a || ' (years old|yo)|a ' || a || ' (year old|yo))([^\p{L}\p{N}_]|$)')),
gender AS (SELECT DISTINCT statusID, "user", g.category FROM n,
  (VALUES ('boy', 0), ('man', 0), ('guy', 0), ('girl', 1), ('gal', 1), ('woman', 1)) g(noun, category)
  WHERE contains(norm, 'a ' || g.noun) AND regexp_matches(norm, '(^|[^\p{L}\p{N}_])i( am|''m) a ' || g.noun || '([^\p{L}\p{N}_]|$)')),
pcand AS MATERIALIZED (SELECT statusID, "user", norm, t.term, t.category FROM n, trait_terms t
  WHERE contains(norm, t.term)),
personality AS (SELECT DISTINCT statusID, "user", category FROM pcand
  WHERE regexp_matches(norm, '(^|[^\p{L}\p{N}_])i( am|''m) (feeling )?'
        || regexp_replace(term, '([.^$*+?()\[\]{}|\\-])', '\\\1', 'g') || '([^\p{L}\p{N}_]|$)')),
labels AS (SELECT *, 'age' AS task FROM age UNION ALL SELECT *, 'gender' FROM gender UNION ALL SELECT *, 'personality' FROM personality),
seeds AS (SELECT DISTINCT "user", category, task FROM labels)
SELECT statusID, "user", category FROM age
