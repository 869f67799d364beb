-- Mean and population deviation of the nine counts over posts with an embedding.
WITH o AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY collected_at DESC) AS rn FROM posts
  WHERE lang = 'en' AND is_retweet = false) WHERE rn = 1),
-- Spark's default English stop words.
stop AS (SELECT [
    'i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours', 'yourself', 'yourselves', 'he',
    'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it', 'its', 'itself', 'they', 'them', 'their', 'theirs',
    'themselves', 'what', 'which', 'who', 'whom', 'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were',
    'be', 'been', 'being', 'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an', 'the',
    'and', 'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for', 'with', 'about',
    'against', 'between', 'into', 'through', 'during', 'before', 'after', 'above', 'below', 'to', 'from', 'up', 'down', 'in',
    'out', 'on', 'off', 'over', 'under', 'again', 'further', 'then', 'once', 'here', 'there', 'when', 'where', 'why',
    'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some', 'such', 'no', 'nor', 'not',
    'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can', 'will', 'just', 'don', 'should',
    'now', 'i''ll', 'you''ll', 'he''ll', 'she''ll', 'we''ll', 'they''ll', 'i''d', 'you''d', 'he''d', 'she''d', 'we''d', 'they''d', 'i''m',
    'you''re', 'he''s', 'she''s', 'it''s', 'we''re', 'they''re', 'i''ve', 'we''ve', 'you''ve', 'they''ve', 'isn''t', 'aren''t', 'wasn''t', 'weren''t',
    'haven''t', 'hasn''t', 'hadn''t', 'don''t', 'doesn''t', 'didn''t', 'won''t', 'wouldn''t', 'shan''t', 'shouldn''t', 'mustn''t', 'can''t', 'couldn''t', 'cannot',
    'could', 'here''s', 'how''s', 'let''s', 'ought', 'that''s', 'there''s', 'what''s', 'when''s', 'where''s', 'who''s', 'why''s', 'would'] AS words),
tk AS (SELECT o.id AS statusID, o.author.screen_name AS "user",
       list_filter(regexp_split_to_array(lower(coalesce(o.text, '')), '[ \t\n\v\f\r]'),
                   lambda x: x <> '' AND NOT list_contains(stop.words, x)) AS tokens FROM o, stop),
tx AS (SELECT statusID, CAST(i AS INTEGER) AS position, tokens[i] AS token
       FROM (SELECT statusID, tokens, unnest(range(1, len(tokens) + 1)) AS i FROM tk)),
sp AS (SELECT line_no, regexp_split_to_array(trim(line, ' '), ' +') AS toks FROM vector_lines),
dict AS (SELECT line_no, toks[1] AS word, list_transform(toks[2:], lambda x: CAST(x AS DOUBLE)) AS vector FROM sp
         WHERE len(toks) = 101
           AND list_bool_and(list_transform(toks[2:], lambda x: regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))),
te AS (SELECT tx.statusID, tx.position, tx.token, dict.line_no, dict.vector FROM tx JOIN dict ON tx.token = dict.word),
pc AS (SELECT statusID, count(*) AS pairs FROM te GROUP BY statusID),
el AS (SELECT statusID, i, avg(vector[i]) AS v FROM te, range(1, 101) r(i) GROUP BY statusID, i),
emb AS (SELECT el.statusID, CAST(pc.pairs AS BIGINT) AS pairs, list(v ORDER BY i) AS embedding
        FROM el JOIN pc ON el.statusID = pc.statusID GROUP BY el.statusID, pc.pairs),
cnt AS (SELECT author.id AS userID, author.screen_name AS "user", author.name AS userName, author.location AS userLocation,
       id AS statusID, text AS status, coalesce(array_to_string(hashtags, ','), '') AS hashTags,
       CAST(coalesce(len(hashtags), 0) AS BIGINT) AS hashTagsCount, CAST(coalesce(len(media), 0) AS BIGINT) AS mediaCount,
       CAST(coalesce(len(urls), 0) AS BIGINT) AS urlCount, CAST(coalesce(len(mentions), 0) AS BIGINT) AS mentionsCount,
       favorite_count AS favoriteCount, retweet_count AS retweetCount, author.favorites AS userFavoriteCount,
       author.followers AS userFollowersCount, author.friends AS userFriendsCount, author.statuses AS userStatusCount FROM o WHERE id IN (SELECT statusID FROM emb)),
stats AS (SELECT 'favoriteCount' AS feature, avg(favoriteCount) AS mean, stddev_pop(favoriteCount) AS std FROM cnt UNION ALL SELECT 'hashTagsCount' AS feature, avg(hashTagsCount) AS mean, stddev_pop(hashTagsCount) AS std FROM cnt UNION ALL SELECT 'mediaCount' AS feature, avg(mediaCount) AS mean, stddev_pop(mediaCount) AS std FROM cnt UNION ALL SELECT 'mentionsCount' AS feature, avg(mentionsCount) AS mean, stddev_pop(mentionsCount) AS std FROM cnt UNION ALL SELECT 'retweetCount' AS feature, avg(retweetCount) AS mean, stddev_pop(retweetCount) AS std FROM cnt UNION ALL SELECT 'urlCount' AS feature, avg(urlCount) AS mean, stddev_pop(urlCount) AS std FROM cnt UNION ALL SELECT 'userFavoriteCount' AS feature, avg(userFavoriteCount) AS mean, stddev_pop(userFavoriteCount) AS std FROM cnt UNION ALL SELECT 'userFollowersCount' AS feature, avg(userFollowersCount) AS mean, stddev_pop(userFollowersCount) AS std FROM cnt UNION ALL SELECT 'userStatusCount' AS feature, avg(userStatusCount) AS mean, stddev_pop(userStatusCount) AS std FROM cnt),
sc AS (SELECT statusID, CASE WHEN (SELECT std FROM stats WHERE feature = 'favoriteCount') = 0 THEN 0.0 ELSE (favoriteCount - (SELECT mean FROM stats WHERE feature = 'favoriteCount')) / (SELECT std FROM stats WHERE feature = 'favoriteCount') END AS norm_favoriteCount, CASE WHEN (SELECT std FROM stats WHERE feature = 'hashTagsCount') = 0 THEN 0.0 ELSE (hashTagsCount - (SELECT mean FROM stats WHERE feature = 'hashTagsCount')) / (SELECT std FROM stats WHERE feature = 'hashTagsCount') END AS norm_hashTagsCount, CASE WHEN (SELECT std FROM stats WHERE feature = 'mediaCount') = 0 THEN 0.0 ELSE (mediaCount - (SELECT mean FROM stats WHERE feature = 'mediaCount')) / (SELECT std FROM stats WHERE feature = 'mediaCount') END AS norm_mediaCount, CASE WHEN (SELECT std FROM stats WHERE feature = 'mentionsCount') = 0 THEN 0.0 ELSE (mentionsCount - (SELECT mean FROM stats WHERE feature = 'mentionsCount')) / (SELECT std FROM stats WHERE feature = 'mentionsCount') END AS norm_mentionsCount, CASE WHEN (SELECT std FROM stats WHERE feature = 'retweetCount') = 0 THEN 0.0 ELSE (retweetCount - (SELECT mean FROM stats WHERE feature = 'retweetCount')) / (SELECT std FROM stats WHERE feature = 'retweetCount') END AS norm_retweetCount, CASE WHEN (SELECT std FROM stats WHERE feature = 'urlCount') = 0 THEN 0.0 ELSE (urlCount - (SELECT mean FROM stats WHERE feature = 'urlCount')) / (SELECT std FROM stats WHERE feature = 'urlCount') END AS norm_urlCount, CASE WHEN (SELECT std FROM stats WHERE feature = 'userFavoriteCount') = 0 THEN 0.0 ELSE (userFavoriteCount - (SELECT mean FROM stats WHERE feature = 'userFavoriteCount')) / (SELECT std FROM stats WHERE feature = 'userFavoriteCount') END AS norm_userFavoriteCount, CASE WHEN (SELECT std FROM stats WHERE feature = 'userFollowersCount') = 0 THEN 0.0 ELSE (userFollowersCount - (SELECT mean FROM stats WHERE feature = 'userFollowersCount')) / (SELECT std FROM stats WHERE feature = 'userFollowersCount') END AS norm_userFollowersCount, CASE WHEN (SELECT std FROM stats WHERE feature = 'userStatusCount') = 0 THEN 0.0 ELSE (userStatusCount - (SELECT mean FROM stats WHERE feature = 'userStatusCount')) / (SELECT std FROM stats WHERE feature = 'userStatusCount') END AS norm_userStatusCount FROM cnt),
feat AS (SELECT sc.statusID, list_concat([norm_favoriteCount, norm_hashTagsCount, norm_mediaCount, norm_mentionsCount, norm_retweetCount, norm_urlCount, norm_userFavoriteCount, norm_userFollowersCount, norm_userStatusCount], emb.embedding) AS features
         FROM sc JOIN emb ON sc.statusID = emb.statusID)
SELECT feature, mean, std FROM stats
