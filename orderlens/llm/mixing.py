"""A mixture of sources by weight: documents repeated or thinned out so that each source brings its share of words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import free_name, settled

WEIGHTS, SHARE, MOST = (3, 1, 2), 1.5, 2.0
#: Draws that are tried for each source; the one that comes nearest to its target holds.
DRAWS = 32
#: Sources whose rates are broadcast at most; more are joined by key.
BROADCAST_SOURCES = 50_000


def word_count(text: Column) -> Column:
    """Words parted by ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """source, source_size, target and rate for each row of ``sizes`` (source, source_size).

    Sources in code point order, NULL last, get the weights in turn and divide ``share`` times all words by
    them. No target exceeds ``most`` times its source; what is left over goes to the others by weight. That
    puts every target at the lower of its limit and its weight times one common level.
    """
    place, fill = Window.orderBy(F.col("source").isNull(), "source"), Window.orderBy("full", "place")
    turn = F.array(*map(F.lit, weights))
    limits = (
        sizes.withColumn("place", F.row_number().over(place))
        .withColumn("weight", F.get(turn, F.expr(f"(place - 1) % {len(weights)}")))
        .withColumn("most", F.col("source_size") * most)
        .withColumn("full", F.col("most") / F.col("weight"))
    )
    steps = limits.withColumn("below", F.sum("most").over(fill) - F.col("most")).withColumn("open", F.sum("weight").over(Window.orderBy(F.desc("full"), F.desc("place"))))
    everything = Window.partitionBy()
    steps = steps.withColumn("level", (F.sum("source_size").over(everything) * share - F.col("below")) / F.col("open"))
    level = F.min(F.when(F.col("level") <= F.col("full"), F.struct("full", "place", "level"))).over(everything)["level"]
    target = F.least("most", F.coalesce(level * F.col("weight"), "most"))
    return steps.withColumn("target", target).select("source", "source_size", "target", F.coalesce(F.least(F.expr("try_divide(target, source_size)"), F.lit(most)), F.lit(0.0)).alias("rate"))


def _copies(rate: Column, draw: Column, doc_id: Column) -> Column:
    """floor(rate) copies, and one more with the rest as its probability, drawn by a hash."""
    chance = F.expr("1D") * F.pmod(F.xxhash64(doc_id, draw), F.lit(1 << 40)) / (1 << 40)
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")).cast("int")


def mixing_rates(sized: DataFrame, **shares) -> DataFrame:
    """source, source_size, target, rate and draw for each source of ``sized`` (doc_id, source, size)."""
    targets = settled(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), **shares))
    tried = with_rates(sized, targets, "plan")
    taken = [F.sum(F.col("size") * _copies(F.col("plan.rate"), F.lit(k), F.col("doc_id"))) for k in range(DRAWS)]
    missed = [F.struct(F.abs(t - F.first("plan.target")).alias("by"), F.lit(k).alias("draw")) for k, t in enumerate(taken)]
    best = tried.groupBy("source").agg(F.array_min(F.array(*missed))["draw"].alias("draw"))
    pairs = targets.alias("t").join(best.alias("b"), F.col("t.source").eqNullSafe(F.col("b.source")))
    return settled(pairs.select("t.*", "b.draw"))


def with_rates(docs: DataFrame, rates: DataFrame, name: str) -> DataFrame:
    """``docs`` with their source's row of ``rates`` as the struct column ``name``."""
    plan = rates.select(F.struct(*rates.columns).alias(name))
    if rates.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    return docs.join(plan, docs["source"].eqNullSafe(F.col(name)["source"]))


def mix_sources(docs: DataFrame, **shares) -> DataFrame:
    """``docs`` (doc_id, source, text and others) with each row as often as the mixture takes it.

    Reruns give the same rows. Documents without words follow their source's rate; a source without any
    words is left out. Rows that repeat a doc_id are drawn alike.
    """
    sized = settled(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    name = free_name(docs, "mixing_plan")
    plan = F.col(name)
    taken = with_rates(docs, mixing_rates(sized, **shares), name)
    times = F.array_repeat(F.lit(True), _copies(plan["rate"], plan["draw"], docs["doc_id"]))
    return taken.select(*[docs[c] for c in docs.columns], F.explode(times).alias(name)).drop(name)


def mixing_report(docs: DataFrame, **shares) -> DataFrame:
    """doc_id, size, source_size, target (its source's) and taken, the words that the mixture takes from each document."""
    sized = settled(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    plan = F.col("plan")
    taken = F.col("size") * _copies(plan["rate"], plan["draw"], F.col("doc_id"))
    return with_rates(sized, mixing_rates(sized, **shares), "plan").select("doc_id", "size", plan["source_size"].alias("source_size"), plan["target"].alias("target"), taken.alias("taken"), "source")
