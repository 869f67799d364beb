"""Labelling authors from their self-descriptions.

Texts are normalised (lower case, straight apostrophes, single spaces) and
searched for first-person statements: an age ("i'm 23 years old"), a gender
noun ("i am a girl") or a personality term from a lexicon ("i'm feeling
calm"). A match must start and end at a boundary, where the neighbouring
character is absent or not a letter, digit or underscore.

Seeds are the distinct (author, category) pairs found; every original post of
a seeded author then carries that author's category for the task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.functions.text import BOUNDARY_AFTER, BOUNDARY_BEFORE, WORD_CHAR, normalise_post_text
from quill.operators.posts import FLAT_COLUMNS, flatten_posts

#: First-person prefix: "i am " or "i'm ".
FIRST_PERSON = rf"{BOUNDARY_BEFORE}i(?: am|'m) "

#: The same prefix in lower-cased text whose apostrophes and white space are as written.
FIRST_PERSON_RAW = rf"(?U){BOUNDARY_BEFORE}i(?:\s+am|['’]m)\s"

#: Age statement; group 1 is the two-digit age.
AGE_PATTERN = (
    FIRST_PERSON
    + rf"(?:(?=[0-9]{{2}} (?:years old|yo){BOUNDARY_AFTER})|a (?=[0-9]{{2}} (?:year old|yo){BOUNDARY_AFTER}))([0-9]{{2}})"
)
AGE_RANGE = (15, 54)

#: Gender nouns and their categories: 0 male, 1 female.
GENDER_NOUNS = {"boy": 0, "man": 0, "guy": 0, "girl": 1, "gal": 1, "woman": 1}
GENDER_PATTERN = FIRST_PERSON + "a (" + "|".join(GENDER_NOUNS) + ")" + BOUNDARY_AFTER

#: Everything after each first-person prefix (captured without consuming it).
TAIL_PATTERN = "(?s)" + FIRST_PERSON + "(?=(.*))"
FEELING = "feeling "

#: Leading run of word characters, the join key between a tail and a term.
LEADING_WORD = rf"\A{WORD_CHAR}*"

TASKS = (("age", 15, 54), ("gender", 0, 1), ("personality", 2, 11))


def task_of(category) -> F.Column:
    expr = None
    for name, lo, hi in TASKS:
        cond = category.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def _normalised(posts: DataFrame) -> DataFrame:
    """Normalised texts with a first-person prefix. Few posts have one, so only these are normalised and searched."""
    return posts.where(F.lower("text").rlike(FIRST_PERSON_RAW)).select(
        F.col("id").alias("statusID"),
        F.col("author.screen_name").alias("user"),
        normalise_post_text(F.col("text")).alias("norm"),
    )


def age_labels(originals: DataFrame) -> DataFrame:
    """(statusID, user, category) for every stated age in range, one row per distinct pair."""
    ages = _normalised(originals).select(
        "statusID", "user", F.explode(F.regexp_extract_all("norm", F.lit(AGE_PATTERN), 1)).alias("age")
    )
    lo, hi = AGE_RANGE
    return (
        ages.select("statusID", "user", F.col("age").cast("int").alias("category"))
        .where(F.col("category").between(lo, hi))
        .distinct()
    )


def gender_labels(originals: DataFrame) -> DataFrame:
    """(statusID, user, category) for every stated gender noun, one row per distinct pair."""
    nouns = _normalised(originals).select(
        "statusID", "user", F.explode(F.regexp_extract_all("norm", F.lit(GENDER_PATTERN), 1)).alias("noun")
    )
    mapping = F.create_map(*[x for k, v in GENDER_NOUNS.items() for x in (F.lit(k), F.lit(v))])
    return nouns.select("statusID", "user", mapping[F.col("noun")].cast("int").alias("category")).distinct()


def personality_labels(originals: DataFrame, terms: DataFrame) -> DataFrame:
    """(statusID, user, category) for every lexicon term a post's author applies to themselves.

    Each first-person tail (and, when it starts with "feeling ", the rest
    after it) is joined to the lexicon on its leading word, then kept when it
    starts with the whole term followed by a boundary. A term such as
    "socially awkward" therefore matches that phrase and not "social".
    """
    tails = _normalised(originals).select(
        "statusID", "user", F.explode(F.regexp_extract_all("norm", F.lit(TAIL_PATTERN), 1)).alias("tail")
    )
    after_feeling = tails.where(F.col("tail").startswith(FEELING)).select(
        "statusID", "user", F.substring("tail", len(FEELING) + 1, 1 << 30).alias("tail")
    )
    candidates = tails.unionByName(after_feeling).withColumn("key", F.regexp_extract("tail", LEADING_WORD, 0))
    lexicon = terms.select("term", "category", F.regexp_extract("term", LEADING_WORD, 0).alias("key"))
    joined = candidates.join(lexicon, "key")
    after = F.substring(F.col("tail"), F.length("term") + 1, 1)
    matched = joined.where(F.col("tail").startswith(F.col("term")) & ((after == "") | ~after.rlike(WORD_CHAR)))
    return matched.select("statusID", "user", F.col("category").cast("int")).distinct()


def self_labels(originals: DataFrame, terms: DataFrame) -> DataFrame:
    """All three kinds of label with their task."""
    parts = [age_labels(originals), gender_labels(originals), personality_labels(originals, terms)]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return union.withColumn("task", task_of(F.col("category")))


def seeds(labels: DataFrame) -> DataFrame:
    """Distinct (user, category, task) of self-described authors."""
    return labels.select("user", "category", "task").distinct()


def users_by_category(labels: DataFrame) -> DataFrame:
    """Distinct self-described screen names per category, sorted."""
    pairs = labels.select("category", "user").distinct()
    return pairs.groupBy("category").agg(F.sort_array(F.collect_list("user")).alias("users"))


def propagate_labels(originals: DataFrame, seed_rows: DataFrame) -> DataFrame:
    """Every original post of each seeded author, once per seed category."""
    posts = originals.select(F.col("id").alias("statusID"), F.col("author.screen_name").alias("user"))
    return posts.join(seed_rows, "user").select("statusID", "user", "category", "task")


def chosen_seeds(seed_rows: DataFrame) -> DataFrame:
    """Per (author, task) the smallest seed category, which the corpus uses."""
    return seed_rows.groupBy("user", "task").agg(F.min("category").alias("category"))


def labelled_corpus(originals: DataFrame, seed_rows: DataFrame) -> DataFrame:
    """Flat original posts of seeded authors, one row per post and task."""
    flat = flatten_posts(originals).drop("category")
    joined = flat.join(chosen_seeds(seed_rows), "user")
    return joined.select(*FLAT_COLUMNS, "task")


def conflicting_labels(seed_rows: DataFrame) -> DataFrame:
    """Authors whose self-descriptions give two or more categories in one task."""
    grouped = seed_rows.groupBy("user", "task").agg(F.sort_array(F.collect_set("category")).alias("categories"))
    return grouped.where(F.size("categories") >= 2).select(
        "user", "task", "categories", F.array_min("categories").alias("chosen")
    )


def corpus_label_counts(corpus: DataFrame) -> DataFrame:
    """Posts and distinct authors per task and category of the corpus."""
    return corpus.groupBy("task", "category").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("user").alias("authors")
    )
