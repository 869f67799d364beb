"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words. A document first takes the whole
copies that its expected number of copies guarantees. The fractional rest is
drawn by Pareto order sampling: documents are ranked by random odds divided by
inclusion odds, and the lowest ranks are taken until the target is reached, so
the sample's size is fixed while each document keeps its own probability, which
follows its weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quill.session import new_work_dir

#: Ranks are first totalled in this many equal slices per source; only the slice at the target is ordered row by row.
SLICES = 1 << 16
#: Steps in which weights count, per doubling: about 4 % each.
STEPS = 16


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, cap: float, weights: list[float]) -> DataFrame:
    """Targets of sources: ``share`` of all words dealt by weight, none above ``cap`` times its source's words.

    Sources in code point order, null last, take the weights in turn. Excess over a cap is dealt anew
    by weight, which comes to one level: sources capped below it get their cap and the others
    ``level * weight``. Ordering the sources by cap per weight finds the level from running sums.
    One row per source is ordered, not one per document.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    w = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(everything) - 1) % len(weights) + 1)
    by_cap = Window.orderBy("per_weight", F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", w)
        .withColumn("cap", F.col("source_size") * F.lit(float(cap)))
        .withColumn("per_weight", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(whole) * F.lit(float(share)))
        .withColumn("spent", F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        # the level if this source and all after it stay below their caps: right for the first that does, lower for later ones
        .withColumn("level", (F.col("total") - F.col("spent")) / F.col("open"))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("per_weight"), F.col("level"))).over(whole))
    )
    target = F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
    return rows.select("source", "source_size", target.alias("target"))


def expected_copies(sizes: DataFrame, targets: DataFrame, cap: float) -> DataFrame:
    """Copies to expect of a document, by source and weight step: its weight times a factor, ``cap`` at most.

    The factor makes a source's expected words meet its target. Ordering the steps from the heaviest finds it from
    running sums, as :func:`source_targets` does for sources. ``rest`` is what whole copies leave open of the target.
    """
    weight = F.pow(F.lit(2.0), F.col("step") / STEPS)
    heaviest = Window.partitionBy("source").orderBy(F.col("step").desc())
    before, onward = heaviest.rowsBetween(Window.unboundedPreceding, -1), heaviest.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy("source")
    steps = (
        sizes.groupBy("source", "step").agg(F.sum("size").alias("words")).alias("s")
        .join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
        .select("s.*", "source_size", "target", weight.alias("weight"))
        .withColumn("open", F.col("target") - F.coalesce(F.sum("words").over(before), F.lit(0)) * F.lit(float(cap)))
        .withColumn("factor", F.try_divide(F.col("open"), F.sum(F.col("words") * F.col("weight")).over(onward)))
        # the factor if all heavier steps are at the cap: right for the first step below it, lower for later ones
        .withColumn("factor", F.max(F.when(F.col("factor") * F.col("weight") <= cap, F.col("factor"))).over(whole))
        .withColumn("expected", F.least(F.lit(float(cap)), F.coalesce(F.col("factor") * F.col("weight"), F.lit(float(cap)))))
    )
    return steps.withColumn("rest", F.col("target") - F.sum(F.floor("expected") * F.col("words")).over(whole)).drop("words", "weight", "open", "factor")


def mix_sources(
    documents: DataFrame,
    share: float = 1.5,
    cap: int = 2,
    weights: tuple[float, ...] = (5, 2, 1),
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weight: Column | None = None,
) -> DataFrame:
    """How many words of every row a mix takes: id, source, text_hash, size, source_size, target, taken, copies.

    A document is taken whole, up to ``cap`` times. A source's taken words differ from its target by
    less than its ranks allow to mend: after the last rank that fits, the one document that best fills
    the gap is added. Within a source, a document with twice the ``weight`` is to be expected twice as often, up to
    the cap; weights that are null or not above 0 count as 1, as do all without it. Null and empty texts have size 0 and are never taken. The draw depends on the
    seed, id and text alone, so reruns agree whatever the partitioning; repeated rows tie and are taken alike.
    Id, source and ``text_hash`` together tell which row is meant, also where ids are null or repeated.
    Needs a folder for the word counts, which the session's checkpoint directory gives.
    """
    spark = documents.sparkSession
    path = new_work_dir(spark, "mixing")
    weight = F.lit(1.0) if weight is None else weight
    key = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    documents.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        F.xxhash64(F.col(text_col)).alias("text_hash"),
        # uniform in (0, 1)
        ((F.shiftrightunsigned(key, 11) + F.lit(0.5)) / F.lit(float(1 << 53))).alias("u"),
        F.coalesce(F.round(F.log2(F.when(weight > 0, weight)) * STEPS), F.lit(0)).cast("int").alias("step"),
    ).write.parquet(path)
    sizes = spark.read.parquet(path)
    targets = source_targets(sizes, share, cap, list(weights))

    # few rows, but used over and over below
    path = new_work_dir(spark, "expected_copies")
    expected_copies(sizes, targets, cap).write.parquet(path)
    expected = spark.read.parquet(path)
    alike = F.col("d.source").eqNullSafe(F.col("t.source")) & (F.col("d.step") == F.col("t.step"))
    odds = lambda p: p / (1 - p)
    fraction = F.col("expected") - F.floor("expected")
    docs = (
        sizes.alias("d").join(expected.alias("t"), alike).select("d.*", "source_size", "target", "expected", "rest")
        .withColumn("certain", F.when(F.col("size") > 0, F.floor(F.col("expected"))).otherwise(0).cast("long"))
        .withColumn("rank", F.when((F.col("size") > 0) & (F.col("rest") > 0) & (fraction > 0), odds(F.col("u")) / odds(fraction)))
        # the same order within a slice as between slices
        .withColumn("slice", F.floor(F.col("rank") / (1 + F.col("rank")) * SLICES))
    )

    running = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        docs.where("slice is not null").groupBy("source", "slice")
        .agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
        .withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
        .where("before <= rest and before + words > rest")
        .select("source", F.col("slice").alias("last_slice"), "before")
    )
    edge = (
        docs.alias("e").join(slices.alias("s"), F.col("e.source").eqNullSafe(F.col("s.source")) & (F.col("e.slice") == F.col("s.last_slice")))
        .select("e.source", "rank", "size", "rest", "before")
        .groupBy("source", "rank", "rest", "before").agg(F.sum("size").alias("size"))
    )
    in_order = Window.partitionBy("source").orderBy("rank")
    cut = (
        edge.withColumn("upto", F.col("before") + F.sum("size").over(in_order))
        .groupBy("source")
        .agg(
            F.max(F.when(F.col("upto") <= F.col("rest"), F.col("rank"))).alias("last_rank"),
            F.max(F.when(F.col("upto") <= F.col("rest"), F.col("upto")).otherwise(F.col("before"))).alias("reached"),
            F.min(F.when(F.col("upto") > F.col("rest"), F.col("rank"))).alias("next_rank"),
        )
    )
    limits = (
        slices.alias("s").join(cut.alias("c"), F.col("s.source").eqNullSafe(F.col("c.source")))
        .select("s.source", "last_slice", "last_rank", "reached", "next_rank")
    )
    ranked = (
        docs.alias("r").join(limits.alias("l"), F.col("r.source").eqNullSafe(F.col("l.source")), "left")
        .select("r.*", "last_slice", "last_rank", "reached", "next_rank")
        .withColumn("gap", F.col("rest") - F.col("reached"))
    )
    drawn = F.coalesce((F.col("slice") < F.col("last_slice")) | (F.col("rank") <= F.col("last_rank")), F.col("rank").isNotNull() & F.col("last_slice").isNull())
    # a document left out that brings the source nearest to its target, if adding one does
    fill = (
        ranked.where((F.col("rank") >= F.col("next_rank")) & (F.col("size") < 2 * F.col("gap")))
        .groupBy("source").agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")).alias("off"), F.col("rank"), F.col("id"))).alias("best"))
    )
    taken = (
        ranked.alias("r").join(fill.alias("f"), F.col("r.source").eqNullSafe(F.col("f.source")), "left")
        .withColumn("drawn", F.coalesce(drawn, F.lit(False)) | F.coalesce((F.col("rank") == F.col("best.rank")) & F.col("id").eqNullSafe(F.col("best.id")), F.lit(False)))
        .withColumn("copies", F.col("certain") + F.col("drawn").cast("long"))
    )
    return taken.select(
        F.col("id").alias(id_col), F.col("r.source").alias(source_col), "text_hash", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )
