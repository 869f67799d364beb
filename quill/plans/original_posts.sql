-- Flat records of English posts that are not retweets, every copy.
SELECT author.id AS userID, author.screen_name AS "user", author.name AS userName, author.location AS userLocation,
       id AS statusID, text AS status, coalesce(array_to_string(hashtags, ','), '') AS hashTags,
       CAST(coalesce(len(hashtags), 0) AS BIGINT) AS hashTagsCount, CAST(coalesce(len(media), 0) AS BIGINT) AS mediaCount,
       CAST(coalesce(len(urls), 0) AS BIGINT) AS urlCount, CAST(coalesce(len(mentions), 0) AS BIGINT) AS mentionsCount,
       favorite_count AS favoriteCount, retweet_count AS retweetCount, author.favorites AS userFavoriteCount,
       author.followers AS userFollowersCount, author.friends AS userFriendsCount, author.statuses AS userStatusCount, CAST(-1 AS INTEGER) AS category FROM posts WHERE lang = 'en' AND is_retweet = false
