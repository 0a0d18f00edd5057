"""Mixing sources to target weights by repeating or leaving out whole documents.

Each source gets a target number of words.  Every document of a source should then be taken the same
number of times on average, which is rarely a whole number.  The fraction is settled by pivotal
rounding: of two documents one passes expected words to the other, chosen at random so that both keep
their expectation, until one of the two is settled.  The source's total stays as it was at every step.

Documents are dealt to small groups, each of which settles all its members but one.  Those left over
form the groups of the next step, so the work is a tree of small groups, and what a source takes
differs from its target by less than one document.  That document is often a large one, so a few documents of
fitting sizes are taken in or left out at the end.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbook.llm.common import read_table, stored

GROUP_ROWS = 64
WORD = r"[^\x20\x09-\x0D]+"
#: Documents that each source takes in or leaves out at the end to come nearer to its target.
CORRECTIONS = 3
#: Closer to a whole number than this, a number of copies counts as whole.
TINY = 1e-9


def source_targets(sizes: DataFrame, share: float, weights: tuple[float, ...], most: float) -> DataFrame:
    """``source, source_size, target, documents`` of each source of ``sizes`` (``source, size``).

    The sources, by code point with null last, get ``weights`` in turn and share ``share`` times all
    words.  No target passes ``most`` times its source's size; what is cut off goes to the others by weight.
    The windows run over one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights) + 1
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn.cast("int")))
    sources = sources.withColumn("most", most * F.col("source_size"))
    # In the order in which sources reach their limit, words per weight left for a source and those after it.
    # That rises while sources are cut off and falls afterwards, so its largest value is the level all others get.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    cut = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    total = share * F.sum("source_size").over(Window.partitionBy())
    left = (total - cut) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = F.max("left").over(Window.partitionBy())
    return sources.withColumn("left", left).select(
        "source", "source_size", F.least("most", F.col("weight") * level).alias("target"), "documents")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def pivot(state: Column, x: Column, seed: int) -> Column:
    """One step of pivotal rounding between the open member of ``state`` and the member ``x``."""
    held = state["open"]
    draw = F.shiftrightunsigned(F.xxhash64(held["doc_id"], x["doc_id"], F.lit(seed)), 11) / F.lit(float(1 << 53))

    def move(words: Column) -> Column:
        up, down = words["up"], words["down"]  # what can pass to the open member, and from it
        moved = F.when(draw * (up + down) < down, up).otherwise(-down)
        return F.struct((held["p"] + moved / held["size"]).alias("held"), (x["p"] - moved / x["size"]).alias("x"))

    def close(p: Column) -> Column:
        first = member(held["doc_id"], held["size"], p["held"])
        second = member(x["doc_id"], x["size"], p["x"])
        settled = F.abs(p["held"] - F.round(p["held"])) < TINY
        return F.struct(F.when(settled, second).otherwise(first).alias("open"),
                        F.array_append(state["done"], F.when(settled, first).otherwise(second)).alias("done"))

    words = F.struct(F.least((1 - held["p"]) * held["size"], x["p"] * x["size"]).alias("up"),
                     F.least(held["p"] * held["size"], (1 - x["p"]) * x["size"]).alias("down"))
    return let(let(words, move), close)


def member(doc_id: Column, size: Column, p: Column) -> Column:
    return F.struct(doc_id.alias("doc_id"), size.alias("size"), p.alias("p"))


def rounded(open_: DataFrame, most_documents: int, seed: int) -> DataFrame:
    """``source, doc_id, size, p`` with every ``p`` of the input, which also has ``documents``, rounded to 0 or 1."""
    groups = F.ceil(F.col("documents") / GROUP_ROWS)
    done, step = [], 0
    while True:
        dealt = open_.withColumn("documents", groups).withColumn(
            "place", F.pmod(F.xxhash64("doc_id", F.lit(seed + step)), F.col("documents")))
        members = dealt.groupBy("source", "documents", "place").agg(
            F.array_sort(F.collect_list(member(F.col("doc_id"), F.col("size"), F.col("p")))).alias("members"))
        start = F.struct(F.col("members")[0].alias("open"), F.slice("members", 1, 0).alias("done"))
        rest = F.slice("members", F.lit(2), F.size("members"))
        level = stored(members.select("source", "documents", F.aggregate(
            rest, start, lambda state, x: pivot(state, x, seed)).alias("state")))
        done.append(level.select("source", F.inline("state.done")))
        open_ = level.select("source", "documents", "state.open.*")
        most_documents, step = -(-most_documents // GROUP_ROWS), step + 1
        if most_documents <= 1:
            break
    # One document of each source is still open: take it if that brings the source nearer to its target.
    done.append(open_.select("source", "doc_id", "size", F.round("p").alias("p")))
    return reduce(DataFrame.unionAll, done)


def nearer(extra: DataFrame, goals: DataFrame) -> DataFrame:
    """Change one document's ``p`` between 0 and 1 in each source whose words come nearer to its ``goal`` by that.

    Rounding leaves a source off its goal by up to half of its largest document.  The document taken in or left out here is
    the one whose size is nearest to the difference.  It is found by an aggregate, and only one row a source is sent back.
    """
    taken = extra.groupBy("source").agg(F.sum(F.col("size") * F.col("p")).alias("taken"))
    gaps = taken.join(goals, F.col("source").eqNullSafe(F.col("of"))).select("of", (F.col("taken") - F.col("goal")).alias("gap"))
    rows = extra.join(gaps, F.col("source").eqNullSafe(F.col("of")))
    left = F.abs(F.abs("gap") - F.col("size"))
    useful = rows.where((F.col("p") == F.when(F.col("gap") > 0, 1.0).otherwise(0.0)) & (left < F.abs("gap")))
    best = useful.groupBy(F.col("source").alias("of")).agg(F.min(F.struct(left.alias("left"), F.isnull("doc_id").alias("no_id"), "doc_id")).alias("best"))
    same = extra["source"].eqNullSafe(best["of"]) & extra["doc_id"].eqNullSafe(best["best.doc_id"])
    return extra.join(best, same, "left").select("source", "doc_id", "size", F.when(F.isnull("best"), F.col("p")).otherwise(1 - F.col("p")).alias("p"))


def copies(docs: DataFrame, share: float = 1.5, weights: tuple[float, ...] = (3, 1, 2), most: int = 2,
           seed: int = 0) -> DataFrame:
    """``source, doc_id, size, source_size, target, copies``: how often the mix takes each document.

    A document's size is its number of words, 0 for a null text.  Rows with equal source and doc_id are
    taken together, as one document; a null source is a source and a null doc_id an id like any other.
    The same rows and seed give the same mix.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
    sizes = stored(docs.select("source", F.col("doc_id").cast("long"), size.alias("size")).groupBy("source", "doc_id").agg(
        F.sum("size").alias("size")))
    sources = stored(source_targets(sizes, share, weights, most))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = sources.withColumn("whole", F.floor(ratio + TINY)).withColumn("p", F.greatest(ratio - F.col("whole"), F.lit(0.0)))
    rows = sizes.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    rows = rows.select("source", "doc_id", "size", "p", "documents")
    open_ = (F.col("size") > 0) & (F.col("p") > TINY)
    extra = rounded(rows.where(open_), sources.agg(F.max("documents")).first()[0] or 0, seed).unionAll(
        rows.where(~open_).select("source", "doc_id", "size", F.lit(0.0)))
    goals = sources.select(F.col("source").alias("of"), (F.col("target") - F.col("whole") * F.col("source_size")).alias("goal"))
    for _ in range(CORRECTIONS):
        extra = stored(nearer(extra, goals))
    facts = sources.select(F.col("source").alias("of"), "source_size", "target", "whole")
    return extra.join(facts, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "doc_id", "size", "source_size", "target", (F.col("whole") + F.round("p").cast("long")).alias("copies"))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with all their columns."""
    taken = copies(docs, **options).where("copies > 0").select(
        F.col("source").alias("of"), F.col("doc_id").alias("taken_id"), F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    same = docs["doc_id"].cast("long").eqNullSafe(taken["taken_id"]) & docs["source"].eqNullSafe(taken["of"])
    return docs.join(taken.hint("merge"), same).select(*(docs[c] for c in docs.columns))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from every document."""
    return copies(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
