"""Mix sources to target weights.

Every document gets a random but repeatable key, a hash of its id and text.
Inside each source the documents are taken in key order until the source's
budget of words is used up; a budget above the source's own size first takes
every document once (an epoch) and then starts again.

The cut is found without sorting a whole source. Keys fall into equal ranges;
word counts per source and range, summed before the shuffle, give the prefix
sum at which each range starts, and only the range that holds the cut is
sorted by key. A source with a third of all rows costs one row per range and
task, and the text never moves.

Defined results: a NULL text has size 0; documents with a NULL source form a
source of their own, last in order; rows equal in id and text share a key and
are taken together; a source without words has target 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tendero.llm.frames import read, stored, word_count
from tendero.operators.relational import number_in_order

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2

KEY_BITS = 62
RANGE_BITS = 12


def mix_key(doc_id: Column, text: Column) -> Column:
    """A repeatable random number of ``KEY_BITS`` bits for a document."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - KEY_BITS)


def key_range(key: Column) -> Column:
    return F.shiftright(key, KEY_BITS - RANGE_BITS)


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most_repeats: float = MOST_REPEATS,
) -> DataFrame:
    """Words that each source should give: ``origin``, ``source_size``, ``target``.

    ``sizes`` holds ``origin`` (a struct around the source, so that NULL
    sources compare as equal) and ``source_size``. Weights repeat over the
    sources in code-point order. All targets together come to ``total_share``
    of all words, in proportion to the weights; a target stops at
    ``most_repeats`` times its source's size and the others share the rest.
    """
    source = F.col("origin.source")
    named = sizes.select("*", source.isNull().alias("unnamed"), source.alias("source"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = stored(
        number_in_order(named, ["unnamed", "source"], "place").select(
            "origin",
            "source_size",
            F.get(cycle, ((F.col("place") - 1) % len(weights)).cast("int")).alias("weight"),
            (F.col("source_size") * float(most_repeats)).alias("most"),
        ),
        "mix-sources",
    )
    level = _level(weighted, total_share)
    return weighted.select("origin", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def _level(weighted: DataFrame, total_share: float) -> float:
    """Words per unit of weight for the sources that stay below their limit.

    Each pass fixes the sources that the current level lifts to their limit
    and spreads the rest over the others. The level only rises, so it settles.
    """
    level = 0.0
    while True:
        full = F.col("most") <= F.col("weight") * F.lit(level)
        total, fixed, weight = weighted.agg(
            F.sum("source_size"), F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if not weight:
            return level
        following = ((total or 0) * total_share - (fixed or 0.0)) / weight
        if following <= level:
            return level
        level = following


def source_cuts(keyed: DataFrame, **options) -> DataFrame:
    """Where each source is cut.

    ``keyed`` holds ``origin``, ``key`` and ``size`` of every document. The
    result has ``origin``, ``source_size``, ``target``, ``epochs`` (how often
    every document is taken) and ``cut``: documents with a smaller key are
    taken once more. A document is on the side of the cut where its middle
    word falls, so a source misses its target by half a document at most.
    """
    ranges = stored(
        keyed.groupBy("origin", key_range(F.col("key")).alias("range")).agg(F.sum("size").alias("words")), "mix-ranges"
    )
    targets = source_targets(ranges.groupBy("origin").agg(F.sum("words").alias("source_size")), **options)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    budgets = stored(targets.withColumn("epochs", epochs.cast("long")).withColumn("rest", rest), "mix-budgets")

    by_range = Window.partitionBy("origin").orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    crossing = stored(
        ranges.withColumn("before", F.sum("words").over(by_range) - F.col("words"))
        .join(budgets.select("origin", "rest"), "origin")
        .where((F.col("rest") > 0) & (F.col("before") + F.col("words") > F.col("rest")))
        .groupBy("origin")
        .agg(F.min(F.struct("range", "before", "rest")).alias("at"))
        .select("origin", "at.*"),
        "mix-crossing",
    )

    by_key = Window.partitionBy("origin").orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("before") + F.sum("words").over(by_key) - F.col("words") / 2
    last_taken = (
        keyed.withColumn("range", key_range(F.col("key")))
        .join(crossing, ["origin", "range"])
        .groupBy("origin", "key", "before", "rest")
        .agg(F.sum("size").alias("words"))
        .withColumn("middle", middle)
        .where(F.col("middle") <= F.col("rest"))
        .groupBy("origin")
        .agg((F.max("key") + 1).alias("after_last"))
    )
    range_start = F.shiftleft(F.col("range"), KEY_BITS - RANGE_BITS)
    return stored(
        budgets.join(crossing.select("origin", "range"), "origin", "left")
        .join(last_taken, "origin", "left")
        .select(
            "origin",
            "source_size",
            "target",
            "epochs",
            F.coalesce("after_last", range_start, F.lit(0)).alias("cut"),
        ),
        "mix-cuts",
    )


def mix(docs: DataFrame, **options) -> DataFrame:
    """Every document with the number of times the mix takes it.

    Returns ``document`` (all columns of ``docs``), ``size``, ``source_size``,
    ``target`` and ``copies``. ``docs`` needs ``doc_id``, ``text`` and ``source``;
    ``options`` are those of :func:`source_targets`.
    """
    keyed = docs.select(
        F.struct("*").alias("document"),
        F.struct("source").alias("origin"),
        mix_key(F.col("doc_id"), F.col("text")).alias("key"),
        word_count(F.col("text")).alias("size"),
    )
    cuts = source_cuts(stored(keyed.select("origin", "key", "size"), "mix-keys"), **options)
    taken_again = (F.col("key") < F.col("cut")).cast("long")
    return keyed.join(cuts, "origin").select(
        "document", "size", "source_size", "target", (F.col("epochs") + taken_again).alias("copies")
    )


def mixed_corpus(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents themselves, repeated where the mix takes them twice."""
    taken = mix(docs, **options).where(F.col("copies") > 0)
    copy = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return taken.select("document", copy.alias("copy")).select("document.*")


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document of the folder."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "source")
    return mix(docs).select(
        "document.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
