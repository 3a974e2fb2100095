"""Mixing of sources to target weights by a proportionate-fair schedule.

Documents of a source form blocks. Block ``k`` of a source with weight ``w``
may not start before slot ``(k - 1) / w`` and must be over by slot ``k / w``.
Serving the released block with the earliest deadline keeps every source less
than one block away from its target share at any point of the mix.
"""

from __future__ import annotations

import heapq
from fractions import Fraction
from math import lcm

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomcast.llm.storage import stored


def block_schedule(weights: dict[str, float], blocks: dict[str, int] | None = None
                   ) -> list[tuple[str, int, int]]:
    """The whole mix: ``(source, number of the block in its source, slot)``.

    ``blocks`` says how many blocks each source has, by default as many as its
    weight. Weights count exactly, without rounding, so errors do not add up
    however long the mix is. Slots of a source that has run out may stay free.
    """
    exact = {source: Fraction(weight) for source, weight in weights.items()}
    scale = lcm(*(w.denominator for w in exact.values()))
    shares = {source: int(w * scale) for source, w in exact.items()}
    total = sum(shares.values())
    blocks = blocks or shares
    waiting = [(0, source, 0) for source in shares if blocks[source]]
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    out, slot = [], 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, source, k = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(k + 1) * total // shares[source]), source, k))
        _, source, k = heapq.heappop(ready)
        out.append((source, k, slot))
        if k + 1 < blocks[source]:
            heapq.heappush(waiting, ((k + 1) * total // shares[source], source, k + 1))
        slot += 1
    return out


def balanced_weights(counts: dict[str, int], exponent: float = 0.5) -> dict[str, float]:
    """Weights in proportion to a power of each source's size; below 1 lifts small sources."""
    return {source: max(count, 1) ** exponent for source, count in counts.items()}


def mixed_order(docs: DataFrame, weights: dict[str, float] | None = None, block_rows: int = 100,
                bucket_rows: int = 50_000) -> DataFrame:
    """The place of every row of ``docs(doc_id, source, ...)`` in the mix.

    Returns ``doc_id``, ``source``, ``block`` (number of the block within its
    source), ``slot`` (of the block in the mix) and ``place`` (of the row in its
    block); sorting by ``slot, place`` gives the mix. ``weights`` names a target
    weight for each source; sources without one, or with 0, get the smallest. By default
    weights follow the square root of the sources' sizes. All documents are
    placed once: where a source runs out, its slots fall away and the others go
    on in proportion.

    Rows of a source are taken in hash order. Their numbers come from counts
    of equal hash ranges, so that no task sees a whole source. The schedule has
    one entry for each block, and only it is made in one place. Null sources
    form a source of their own. Rows that repeat a ``doc_id`` get a place each.
    Further columns are ignored. An empty table gives an empty mix.
    """
    named = F.coalesce(F.col("source").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id"), F.col("source"), named.alias("name"),
                       F.xxhash64("doc_id").alias("h"))
    counts = {r["name"]: r["count"] for r in rows.groupBy("name").count().collect()}
    if not counts:
        return rows.select("doc_id", "source", *[F.lit(0).cast("long").alias(c)
                                                 for c in ("block", "slot", "place")])
    weights = weights or balanced_weights(counts)
    floor = min((w for w in weights.values() if w > 0), default=1)
    plan = block_schedule({name: weights.get(name) or floor for name in counts},
                          {name: -(-count // block_rows) for name, count in counts.items()})
    bits = max(0, (sum(counts.values()) // bucket_rows).bit_length())
    spread = rows.withColumn("range", F.shiftright("h", 63 - bits) if bits else F.lit(0).cast("long"))

    sizes = spread.groupBy("name", "range").count()
    before = Window.partitionBy("name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(sizes.select("name", "range", F.coalesce(F.sum("count").over(before), F.lit(0))
                                  .alias("offset")), "mix-offsets")
    within = Window.partitionBy("name", "range").orderBy("h", "doc_id")
    numbered = spread.withColumn("number", F.row_number().over(within) - 1).join(
        offsets, ["name", "range"]).withColumn("number", F.col("number") + F.col("offset"))

    names, blocks, slots = zip(*plan, strict=True)
    schedule = stored(docs.sparkSession.createDataFrame(pa.table({
        "name": pa.array(names, pa.string()), "block": pa.array(blocks, pa.int64()),
        "slot": pa.array(slots, pa.int64())})), "mix-schedule")
    return numbered.withColumn("block", F.floor(F.col("number") / block_rows)).join(
        schedule, ["name", "block"]).select(
        "doc_id", "source", "block", "slot", (F.col("number") % block_rows).alias("place"))
