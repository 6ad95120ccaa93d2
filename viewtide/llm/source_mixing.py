"""Interleave sources so that every stretch of a corpus has the target weights.

Documents of a source form blocks.  A source with share f of the places may put
its i-th block (from 0) at place floor(i/f) at the earliest and has to put it
before place ceil((i+1)/f).  Each place goes to the block that is due first of
those that may come (Pfair scheduling).  Up to any place, every source is then
less than one block away from its share.

The order follows from the sources and their shares alone, by the same rule for
any number of sources and places.  It is found by splitting the blocks by their
due places, level by level, in parallel.  Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtide.session import materialize

#: A source is numbered in so many parallel slices.
SLICES = 1024
#: Blocks that are numbered together.
CHUNK = 1024
#: Parts into which blocks are split at each level of the schedule.
WAYS = 16
#: Against rounding in products and quotients of shares.
SLACK = 1e-9


def temperature_weights(documents: DataFrame, exponent: float) -> DataFrame:
    """(source, weight): documents per source to the power ``exponent``; below 1, small sources gain."""
    return documents.groupBy("source").count().select("source", F.pow("count", F.lit(exponent)).alias("weight"))


def blocks_to_place(sources: DataFrame, places: int) -> DataFrame:
    """(mix_source, turn, release, rank): blocks that may come before place ``places``.

    A block may take place ``release`` or a later one; ``rank`` numbers the blocks by
    the place before which they are due, then by source.
    """
    total = sources.agg(F.sum("share")).first()[0]
    count = F.ceil(places * F.col("share") - SLACK)
    chunks = sources.withColumn("share", F.col("share") / total).withColumn("count", count).where("count > 0").withColumn(
        "chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("count") - 1) / CHUNK))))
    turns = F.sequence(F.col("chunk") * CHUNK, F.least((F.col("chunk") + 1) * CHUNK, F.col("count")) - 1)
    due = F.ceil((F.col("turn") + 1) / F.col("share") - SLACK)
    blocks = chunks.repartition("mix_source", "chunk").select("mix_source", "share", F.explode(turns).alias("turn")).select(
        "mix_source", "turn", F.floor((F.col("turn") + SLACK) / F.col("share")).alias("release"), due.alias("due"),
        F.floor(due / CHUNK).alias("slice"))
    before = F.sum("count").over(Window.orderBy("slice")) - F.col("count")
    slices = blocks.groupBy("slice").count().select("slice", before.alias("before"))
    nth = F.row_number().over(Window.partitionBy("slice").orderBy("due", "mix_source", "turn"))
    return blocks.withColumn("nth", nth).join(slices, "slice").select(
        "mix_source", "turn", "release", (F.col("before") + F.col("nth") - 1).alias("rank"))


def source_schedule(sources: DataFrame, places: int) -> DataFrame:
    """(mix_source, turn, place) of ``places`` places for any number of ``sources`` (mix_source, share).

    Blocks of low rank never wait for others, so the places that the first part of
    the ranks takes follow from their releases alone: a place stays free if none of
    them waits there.  Ranks are split into WAYS parts, each with the places that
    it takes, and these again, until every place has one block.
    """
    if not places:
        return sources.sparkSession.createDataFrame([], "mix_source string, turn long, place long")
    blocks = materialize(blocks_to_place(sources, places), "mix-blocks")
    levels, count = 0, blocks.count()
    while WAYS**levels < count:
        levels += 1
    # In order of time; blocks stand before the place of their release.
    rows = blocks.select(F.col("release").alias("at"), F.lit(False).alias("is_place"), "rank").unionByName(
        sources.sparkSession.range(places).select(F.col("id").alias("at"), F.lit(True).alias("is_place"), F.lit(None).cast("long").alias("rank")))
    rows = rows.withColumn("team", F.lit(0).cast("long"))
    time = Window.partitionBy("team").orderBy("at", "is_place")
    so_far = time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = time.rowsBetween(Window.unboundedPreceding, -1)
    for level in reversed(range(levels)):
        part = F.floor(F.col("rank") / WAYS**level) % WAYS
        # Blocks of the first parts less places; a new low is a place where none of them waits.
        waiting = {f"waiting{k}": F.sum(F.when(F.col("is_place"), -1).when(part < k, 1).otherwise(0)).over(so_far) for k in range(1, WAYS)}
        rows = rows.select("*", *[c.alias(name) for name, c in waiting.items()])
        rows = rows.select("at", "is_place", "rank", "team", *[
            (F.col(name) < F.least(F.min(name).over(earlier), F.lit(0))).cast("long").alias(name) for name in waiting])
        free = sum((F.col(name) for name in waiting), F.lit(0))
        rows = rows.select("at", "is_place", "rank", (F.col("team") * WAYS + F.when(F.col("is_place"), free).otherwise(part)).alias("team"))
    taken = rows.where("is_place").select(F.col("team").alias("rank"), F.col("at").alias("place"))
    return blocks.join(taken, "rank").select("mix_source", "turn", "place")


def mix_sources(documents: DataFrame, weights: DataFrame, block_documents: int = 16, max_passes: int = 10) -> DataFrame:
    """``documents`` (doc_id, source and any other columns) in mixed order, with
    mix_place, the place of its block in the mix, and mix_pass, how often its
    source was gone through before.

    ``weights``: (source, weight), each source once; a source's share of the
    documents read is its share of the weights.  Every document of a weighted
    source occurs.  The mix ends when every source was used once; until then
    those that are through start again, up to ``max_passes`` times.  A source
    that was used so often leaves its further places empty: the mix then has
    less of it than its weight asks for.

    Blocks have ``block_documents`` documents; a source with fewer is one block
    and comes the more often.  Within a source, documents follow a hash of
    doc_id.  A null source is a source of its own.  No documents give no rows.
    """
    if {"mix_place", "mix_pass"} & set(documents.columns):
        raise ValueError("mix_place and mix_pass are names of the result")

    def named(source: Column) -> Column:  # null gets a name that no source has
        return F.concat(F.when(source.isNull(), "-").otherwise("="), F.coalesce(source.cast("string"), F.lit("")))

    key = F.xxhash64("doc_id")
    numbered = documents.select(F.struct("*").alias("row"), named(F.col("source")).alias("mix_source"), key.alias("key"))
    numbered = numbered.withColumn("slice", F.pmod("key", F.lit(SLICES)))
    source = Window.partitionBy("mix_source")
    slices = materialize(
        numbered.groupBy("mix_source", "slice").count()
        .join(weights.where("weight > 0").select(named(F.col("source")).alias("mix_source"), "weight"), "mix_source").select(
            "mix_source", "slice", "weight", F.sum("count").over(source).alias("size"),
            F.coalesce(F.sum("count").over(source.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        ), "mix-slices")
    sizes = slices.groupBy("mix_source").agg(F.first("size").alias("size"), F.first("weight").alias("weight"))
    blocks = F.ceil(F.col("size") / block_documents)
    # Blocks are the rarer, the more documents they have.
    shares = materialize(sizes.select("mix_source", blocks.alias("blocks"), (F.col("weight") * blocks / F.col("size")).alias("share")), "mix-shares")
    places = shares.agg(F.ceil(F.max((F.col("blocks") + 1) / F.col("share")) * F.sum("share"))).first()[0] or 0
    schedule = materialize(source_schedule(shares.select("mix_source", "share"), places).join(shares, "mix_source"), "mix-turns")
    end = schedule.where("turn = blocks - 1").agg(F.max("place")).first()[0] or 0
    turns = schedule.where(F.col("place") <= end).select(
        "mix_source", (F.col("turn") % F.col("blocks")).alias("block"), F.col("place").alias("mix_place"),
        F.floor(F.col("turn") / F.col("blocks")).alias("mix_pass"),
    ).where(F.col("mix_pass") < max_passes)

    in_slice = F.row_number().over(Window.partitionBy("mix_source", "slice").orderBy("key"))
    # The last block isn't smaller than the others by more than one document.
    block = F.floor((F.col("before") + F.col("nth") - 1) * F.ceil(F.col("size") / block_documents) / F.col("size"))
    dealt = numbered.select("row", "mix_source", "slice", in_slice.alias("nth")).join(slices, ["mix_source", "slice"]).select(
        "row", "mix_source", block.alias("block"))
    return dealt.join(turns, ["mix_source", "block"]).select("row.*", "mix_place", "mix_pass")
