"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of band hashes are computed per document, and every pair
of one band from each collection is the key of one hash table. So
``bands * bands`` tables need only ``2 * bands`` band hashes, about the square
root of what independent tables would cost. Documents that meet in a table are
candidates; a link counts only once both full shingle sets have been compared.

Members of a large cell are first compared with a few others, which joins most
of them. Whatever is still apart once that no longer pays goes through an exact
search: two linked sets must share one of their rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.llm.components import connected_components
from roomcast.llm.shingles import WordHasher, mix, shingle_set
from roomcast.llm.storage import small_batches, stored

SIGNATURE = ("doc_id long, set_id long, n_shingles long, sketch binary, "
             "left array<long>, right array<long>")
BLOCK = 4096
LEADERS = 8
#: Comparing large cells with a few members pays while at least this share of the pairs are links.
WORTHWHILE = 0.1
BITMAP = 2048
LIST_ROWS = 128
SAMPLED_SETS = 10_000
#: A list of up to this many documents is sent to every task, so that the texts stay where they are.
BROADCAST_DOCUMENTS = 4_000_000


def _seeds(count: int) -> np.ndarray:
    return mix(np.arange(1, count + 1, dtype=np.uint64) << np.uint64(20)) | np.uint64(1)


def band_hashes(shingles: np.ndarray, bands: int, rows: int) -> tuple[np.ndarray, bytes]:
    """Both collections of band hashes, of shape ``(2, bands)``, and a byte of each minimum."""
    seeds = _seeds(2 * bands * rows)
    least = np.full(len(seeds), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), BLOCK):
        np.minimum(least, (shingles[start:start + BLOCK, None] * seeds).min(0), out=least)
    sketch = (least >> np.uint64(24)).astype(np.uint8).tobytes()
    least = least.reshape(2, bands, rows)
    out = np.zeros((2, bands), np.uint64)
    for k in range(rows):
        out = mix(out + least[:, :, k])
    return out, sketch


def _set_id(shingles: np.ndarray) -> int:
    """One 64-bit name for a whole set."""
    total = mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))
    return int(mix(total).view(np.int64)[0])


def _signatures(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in small_batches(batches):
            ids: list[int | None] = [None] * batch.num_rows
            sketches: list[bytes | None] = [None] * batch.num_rows
            sizes = np.zeros(batch.num_rows, np.int64)
            hashes = np.zeros((2, batch.num_rows, bands), np.uint64)
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            for row, hashed in enumerate(hasher.all(texts)):
                shingles = shingle_set(hashed, words)
                sizes[row] = len(shingles)
                if len(shingles):
                    ids[row] = _set_id(shingles)
                    hashes[:, row], sketches[row] = band_hashes(shingles, bands, rows)
            offsets = np.arange(0, (batch.num_rows + 1) * bands, bands, dtype=np.int32)
            lists = [pa.ListArray.from_arrays(offsets, h.reshape(-1).view(np.int64)) for h in hashes]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.int64()),
                                              pa.array(sizes), pa.array(sketches, pa.binary()), *lists],
                                             ["doc_id", "set_id", "n_shingles", "sketch", "left", "right"])

    return docs.mapInArrow(run, SIGNATURE)


def _full_sets(docs: DataFrame, words: int) -> DataFrame:
    """``(set_id, shingles)`` with the sorted hashes packed as bytes.

    Rows whose text has another set drop out: they only share a ``doc_id``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in small_batches(batches):
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            sets = [shingle_set(h, words) for h in hasher.all(texts)]
            packed = pa.array([s.tobytes() for s in sets], pa.binary())
            same = [len(s) > 0 and _set_id(s) == i for s, i in
                    zip(sets, batch.column(0).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), packed], ["set_id", "shingles"]
                                             ).filter(pa.array(same, pa.bool_()))

    return docs.mapInArrow(run, "set_id long, shingles binary")


def _linked(pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b, left, right)`` whose full sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                shared = len(x) + len(y) - len(np.unique(np.concatenate((x, y))))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.mapInArrow(run, "a long, b long")


def _partners(members: DataFrame, leaders: int, percent: int) -> DataFrame:
    """Likely pairs of each member with the foremost members of its cell, if of another component.

    A member meets all others of a cell of up to ``LEADERS + 1``, and at most
    ``leaders`` members of a larger one.
    Pairs are likely if their minima agree often enough; the bound lies four
    standard deviations below the wanted similarity, so that in effect only
    pairs go which the full comparison would refuse.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lists = batch.column(2)
            found = lists.flatten()
            row = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            own, other = (np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(len(c), -1)
                          for c in (batch.column(1), found.field("sketch")))
            share, count = percent / 100, own.shape[1]
            least = count * share - 4 * (count * share * (1 - share)) ** 0.5
            near = (own[row] == other).sum(1) >= least
            x, y = batch.column(0).to_numpy()[row][near], found.field("id").to_numpy()[near]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.maximum(x, y)), pa.array(np.minimum(x, y))], ["a", "b"])

    slot = F.when(F.col("n") <= LEADERS + 1, F.col("set_id")).otherwise(
        F.pmod(F.xxhash64("set_id"), F.lit(leaders))).alias("slot")
    first = members.groupBy("key", slot).agg(
        F.max(F.struct("rank", F.col("set_id").alias("id"), F.col("component").alias("of"), "sketch"))
        .alias("first"), F.min("component").alias("lo"), F.max("component").alias("hi"))
    first = first.groupBy("key").agg(F.collect_list("first").alias("first"), F.min("lo").alias("lo"),
                                     F.max("hi").alias("hi")).where("lo < hi").select("key", "first")
    others = F.filter("first", lambda x: x["of"] != F.col("component"))
    return (members.join(first, "key").select("set_id", "sketch", others.alias("others"))
            .where(F.size("others") > 0).mapInArrow(run, "a long, b long").distinct())


def _common_shingles(full: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles in more than a thousandth of a bounded sample of the sets, sorted, and their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column(0):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(packed.as_buffer(), np.int64))], ["shingle"])

    total = full.count()
    step = total // SAMPLED_SETS + 1
    sample = full.where(F.pmod(F.xxhash64("set_id"), F.lit(step)) == 0).select("shingles")
    found = sample.mapInArrow(run, "shingle long").groupBy("shingle").agg(F.count("*").alias("n")).where(
        F.col("n") > max(1, total // step // 1000)).toArrow()
    shingles = found["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], found["n"].to_numpy()[order]


def _rare_shingles(full: DataFrame, percent: int) -> DataFrame:
    """``(set_id, size, bitmap, rare)``: what an exact search needs to know of each set.

    Linked sets share at least ``percent`` of the shingles of either. So if all
    are put in one order, the first of them, one more than may be missing,
    cannot be disjoint. The order starts with rare ones to keep their lists short.
    Each shingle flips one bit of the bitmap, so two bitmaps never differ in
    more bits than the sets do in shingles.
    """
    common, counts = _common_shingles(full)
    common, counts = np.append(common, np.uint64(2 ** 64 - 1)), np.append(counts, 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, bitmaps, rare = [], [], []
            for packed in batch.column(1):
                shingles = np.frombuffer(packed.as_buffer(), np.uint64)
                at = np.searchsorted(common, shingles)
                order = np.argsort(np.where(common[at] == shingles, counts[at], 0), kind="stable")
                may_miss = len(shingles) * (100 - percent) // 100
                sizes.append(len(shingles))
                rare.append(shingles[order[:may_miss + 1]].view(np.int64))
                flips = np.bincount((shingles % np.uint64(BITMAP)).astype(np.int64), minlength=BITMAP)
                bitmaps.append(np.packbits((flips & 1).astype(bool)).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(bitmaps, pa.binary()),
                 pa.array(rare, pa.list_(pa.int64()))], ["set_id", "size", "bitmap", "rare"])

    return full.select("set_id", "shingles").mapInArrow(
        run, "set_id long, size long, bitmap binary, rare array<long>")


def _possible_links(sets: DataFrame, percent: int) -> DataFrame:
    """All pairs ``(a, b)`` of different components that share a rare shingle and may be linked.

    ``sets`` has ``set_id, component, size, bitmap, rare``. The sets with a
    shingle are cut into lists of about ``LIST_ROWS``, and lists are compared
    as a whole, so pairs become rows only if sizes and bitmaps allow a link.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(batch.column(0), batch.column(1), strict=True):
                (a, of_a, n_a, bits_a), (b, of_b, n_b, bits_b) = (
                    (*(x.values.field(k).to_numpy() for k in ("id", "of", "size")),
                     np.frombuffer(b"".join(x.values.field("bitmap").to_pylist()), np.uint64
                                   ).reshape(len(x.values), -1)) for x in pair)
                least, most = np.minimum(n_a[:, None], n_b), np.maximum(n_a[:, None], n_b)
                i, j = np.nonzero((of_a[:, None] != of_b) & (100 * least >= percent * most))
                differ = np.bitwise_count(bits_a[i] ^ bits_b[j]).sum(1, dtype=np.int64)
                near = (100 + percent) * differ <= (100 - percent) * (n_a[i] + n_b[j])
                x, y = a[i[near]], b[j[near]]
                if len(x):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.maximum(x, y)), pa.array(np.minimum(x, y))], ["a", "b"])

    keyed = sets.select("set_id", "component", F.explode("rare").alias("key"))
    shared = stored(keyed.groupBy("key").agg(
        F.count("*").alias("n"), F.min("component").alias("lo"), F.max("component").alias("hi"))
        .where("lo < hi").select("key", "n"), "shared-shingles")
    part = F.pmod(F.xxhash64("set_id"), F.ceil(F.col("n") / LIST_ROWS)).alias("part")
    entry = F.struct(F.col("set_id").alias("id"), F.col("component").alias("of"), "size", "bitmap")
    lists = stored(keyed.select("key", "set_id").join(shared, "key").join(sets.drop("rare"), "set_id").groupBy(
        "key", part).agg(F.collect_list(entry).alias("list")), "shingle-lists")
    one, other = (lists.select("key", F.col("part").alias(f"{x}_part"), F.col("list").alias(x)) for x in "xy")
    return one.join(other, "key").where("x_part <= y_part").select("x", "y").mapInArrow(
        run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity_percent: int = 80,
                    bands: int = 10, rows: int = 3) -> DataFrame:
    """Group the rows of ``docs(doc_id, text, ...)`` whose texts nearly agree.

    Returns one row per document: ``doc_id``, ``n_shingles`` (distinct
    shingles), ``component_id`` (the smallest ``doc_id`` reachable over links)
    and ``kept`` (whether the document is that one). Two documents are linked
    if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of ``similarity_percent`` or more.

    Copies with equal sets are one node of the search, however many there are.
    Small table cells are compared whole. In larger ones, members are compared
    with the most central member and then with a few members of other
    components, while that joins many. The members of large cells
    that are still apart then go through an exact search over their rarest
    shingles, so no link in a cell is lost to its size. With the default bands a
    pair at exactly 0.8 meets in a cell with a probability of 0.998.

    Null and empty texts have no shingles and stay alone. A null ``doc_id``
    never names a group unless all its documents have none. Rows that repeat a
    ``doc_id`` are judged by their own texts; texts that occur only without one
    are grouped with equal sets alone. Further columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    signed = stored(_signatures(texts, shingle_words, bands, rows), "signatures")
    sets = signed.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"),
        F.first("left").alias("left"), F.first("right").alias("right"))
    sets = stored(sets, "sets")

    keyed = _table_keys(sets, bands)
    shared = stored(keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "cells")
    cells = stored(keyed.join(shared, "key"), "cell-members")
    central = cells.groupBy("set_id").agg(F.sum("n").alias("central"))
    central = stored(central.join(sets.select("set_id", "doc_id", "sketch"), "set_id"), "central")
    wanted = central.select("doc_id", "set_id")
    if wanted.count() <= BROADCAST_DOCUMENTS:
        wanted = F.broadcast(wanted)
    full = stored(_full_sets(texts.join(wanted, "doc_id").select("set_id", "text"), shingle_words),
                  "full-sets")
    components = _search(cells, central.select("set_id", "central", "sketch"), full, similarity_percent)

    grouped = sets.select("set_id", "doc_id").join(components, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    first = stored(grouped.groupBy("component").agg(F.min("doc_id").alias("component_id")), "first")
    named = stored(grouped.join(first, "component").select("set_id", "component_id"), "named")
    return signed.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _table_keys(sets: DataFrame, bands: int) -> DataFrame:
    """``(set_id, key)`` for each table in which a set may meet another.

    Sets that meet in a table agree in both of its bands. So bands that no other
    set has are dropped before the others are paired; most sets have none left.
    """
    parts = sets.select("set_id", F.posexplode(F.concat("left", "right")).alias("i", "x")).select(
        "set_id", (F.col("i") < bands).alias("is_left"), F.xxhash64("i", "x").alias("band"))
    shared = stored(parts.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band"), "bands")
    left, right = (F.collect_list(F.when(side, F.col("band"))) for side in (F.col("is_left"), ~F.col("is_left")))
    paired = stored(parts.join(shared, "band").groupBy("set_id").agg(left.alias("left"), right.alias("right")),
                    "paired-bands")
    return (paired.select("set_id", "right", F.explode("left").alias("x"))
            .select("set_id", "x", F.explode("right").alias("y"))
            .select("set_id", F.xxhash64("x", "y").alias("key")))


def _search(cells: DataFrame, central: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """``(set_id, component)`` of all linked sets.

    The first pass compares small cells whole and the members of larger ones
    with the most central one. Later passes compare the larger ones with
    ``LEADERS`` members, in an order that changes each time. As each pass reads every cell that
    is still open, they end once few of their pairs are links (see :data:`WORTHWHILE`).
    Cells whose members are all of one component are left out from then on.
    The exact search finds every link that is left in the others.
    """
    spark = cells.sparkSession
    tried = spark.createDataFrame([], "a long, b long")
    components = spark.createDataFrame([], "set_id long, component long")
    large = cells.where(F.col("n") > LEADERS + 1).select("key", "set_id", "n")
    left, right = (full.select(F.col("set_id").alias(end), F.col("shingles").alias(name))
                   for end, name in (("a", "left"), ("b", "right")))

    def placed(rows: DataFrame) -> DataFrame:
        return rows.join(components, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))

    def unsettled(rows: DataFrame) -> DataFrame:
        rows = placed(rows.select("key", "set_id", "n"))
        mixed = rows.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
        return stored(rows.join(mixed.where("lo < hi"), "key", "left_semi"), "open-cells")

    def links(pairs: DataFrame) -> DataFrame:
        both = pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
        return stored(_linked(both, percent), "links")

    def joined(found: DataFrame) -> DataFrame:
        return connected_components(found.union(components)).withColumnRenamed("node", "set_id")

    turn, rows = 0, cells.withColumn("component", F.col("set_id"))
    while True:
        ranked = rows.join(central, "set_id").withColumn(
            "rank", F.xxhash64("set_id", F.lit(turn)) if turn else F.col("central"))
        likely = _partners(ranked, LEADERS if turn else 1, percent)
        pairs = stored(likely.join(tried, ["a", "b"], "left_anti"), "pairs")
        tried, found = tried.union(pairs), links(pairs)
        gained = found.count()
        if gained:
            components = joined(found)
        if turn and gained <= WORTHWHILE * pairs.count():
            break
        large = unsettled(large)
        if large.isEmpty():
            return components
        turn, rows = turn + 1, large

    open_sets = stored(placed(large.select("set_id").distinct()), "open-sets")
    open_full = stored(full.join(open_sets, "set_id", "left_semi"), "open-full-sets")
    rare = stored(_rare_shingles(open_full, percent).join(open_sets, "set_id"), "rare-shingles")
    found = links(stored(_possible_links(rare, percent).join(tried, ["a", "b"], "left_anti"), "pairs"))
    return components if found.isEmpty() else joined(found)
