"""Short-post operators: flattening, language filter and de-duplication.

Posts arrive as collected copies: the same post may be collected again later
with higher counts, and exact repeats occur. ``latest_copies`` keeps the most
recently collected copy of each id with a max-by aggregate, which Spark
combines partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The nine engagement counts used as model features, in feature order.
COUNT_FEATURES = [
    "favoriteCount", "hashTagsCount", "mediaCount", "mentionsCount", "retweetCount",
    "urlCount", "userFavoriteCount", "userFollowersCount", "userStatusCount",
]

#: Columns of the flat post record, in order.
FLAT_COLUMNS = [
    "userID", "user", "userName", "userLocation", "statusID", "status", "hashTags",
    "hashTagsCount", "mediaCount", "urlCount", "mentionsCount", "favoriteCount", "retweetCount",
    "userFavoriteCount", "userFollowersCount", "userFriendsCount", "userStatusCount", "category",
]


def _entity_count(c: str) -> F.Column:
    return F.when(F.col(c).isNull(), F.lit(0)).otherwise(F.size(F.col(c))).cast("bigint")


def flat_record() -> list[F.Column]:
    return [
        F.col("author.id").alias("userID"),
        F.col("author.screen_name").alias("user"),
        F.col("author.name").alias("userName"),
        F.col("author.location").alias("userLocation"),
        F.col("id").alias("statusID"),
        F.col("text").alias("status"),
        F.coalesce(F.array_join("hashtags", ","), F.lit("")).alias("hashTags"),
        _entity_count("hashtags").alias("hashTagsCount"),
        _entity_count("media").alias("mediaCount"),
        _entity_count("urls").alias("urlCount"),
        _entity_count("mentions").alias("mentionsCount"),
        F.col("favorite_count").alias("favoriteCount"),
        F.col("retweet_count").alias("retweetCount"),
        F.col("author.favorites").alias("userFavoriteCount"),
        F.col("author.followers").alias("userFollowersCount"),
        F.col("author.friends").alias("userFriendsCount"),
        F.col("author.statuses").alias("userStatusCount"),
        F.lit(-1).cast("int").alias("category"),
    ]


def flatten_posts(raw: DataFrame) -> DataFrame:
    """The 18-column flat record of each raw post; ``category`` is -1 (unlabelled)."""
    return raw.select(*flat_record())


def is_original(lang: str = "en") -> F.Column:
    """Posts in ``lang`` (exact, case-sensitive) that are not retweets."""
    return (F.col("lang") == lang) & (F.col("is_retweet") == F.lit(False))


def latest_copies(raw: DataFrame) -> DataFrame:
    """One row per post id: the copy with the greatest ``collected_at``."""
    cols = raw.columns
    best = raw.groupBy("id").agg(F.max_by(F.struct(*cols), "collected_at").alias("p"))
    return best.select(*[F.col("p")[c].alias(c) for c in cols])


def original_posts(raw: DataFrame, lang: str = "en") -> DataFrame:
    """Every copy of the original posts in flat form (no de-duplication)."""
    return flatten_posts(raw.where(is_original(lang)))


def text_view(raw: DataFrame) -> DataFrame:
    """The columns self-description matching needs: id, collected_at, text and the author's screen name.

    Rows equal in (id, collected_at) are identical copies, so de-duplicating
    this narrow view keeps exactly the text of the full latest copy while the
    shuffle and sort carry three columns instead of the whole post.
    """
    author = F.struct(F.col("author.screen_name").alias("screen_name")).alias("author")
    return raw.select("id", "collected_at", "text", author)


def original_latest(raw: DataFrame, lang: str = "en", narrow: bool = False) -> DataFrame:
    """Raw original posts, one per id, the latest collected copy.

    With ``narrow`` only the columns of ``text_view`` are kept.
    """
    originals = raw.where(is_original(lang))
    return latest_copies(text_view(originals) if narrow else originals)


def count_growth(originals: DataFrame) -> DataFrame:
    """How the engagement counts of each post grew between its first and its last collected copy.

    Returns author_id (of the last copy), statusID, hours between the copies, and one row per count: feature and
    growth, which may be negative. Posts collected at one time only are left out, and so are counts that a copy lacks.
    """
    ends = originals.select("collected_at", *flat_record()).groupBy("statusID").agg(
        F.min("collected_at").alias("begin"), F.max("collected_at").alias("end"),
        F.min_by(F.struct(*COUNT_FEATURES), "collected_at").alias("first"),
        F.max_by(F.struct("userID", *COUNT_FEATURES), "collected_at").alias("last"),
    )
    growth = [F.struct(F.lit(c).alias("feature"), (F.col(f"last.{c}") - F.col(f"first.{c}")).alias("growth")) for c in COUNT_FEATURES]
    hours = (F.unix_micros("end") - F.unix_micros("begin")) / 3.6e9
    found = ends.where("end > begin").select(F.col("last.userID").alias("author_id"), "statusID", hours.alias("hours"), F.inline(F.array(*growth)))
    return found.where("growth is not null")
