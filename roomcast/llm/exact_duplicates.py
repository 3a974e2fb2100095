"""Exact duplicates by Grace hash partitioning with full content comparison.

Records are spilled to files in the shared folder and partitioned by hash bits,
again and again, until every bucket fits an open-addressing table in memory.
The table compares whole contents, so a hash collision never merges two texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.llm.shingles import WHITE_SPACE
from roomcast.llm.storage import stored

#: A spill row is either a member (a document and its digest) or a content with its totals.
SPILL = ("doc_id long, text_sha256 binary, content binary, hash long, size long, "
         "copies long, longest long")
GROUPS = "text_sha256 binary, keep_id long, group_size long"


class ContentTable:
    """An open-addressing hash table of contents, with the totals of equal ones.

    Of equal contents, the document with the longest original text stays, and
    of those the one with the smallest id.
    """

    def __init__(self) -> None:
        self.slots = np.full(1024, -1, np.int64)
        self.entries: list[list] = []
        self.bytes = 0

    def _slot(self, content: bytes, code: int) -> int:
        mask = len(self.slots) - 1
        at = code & mask
        while (entry := self.slots[at]) >= 0:
            if self.entries[entry][1] == code and self.entries[entry][0] == content:
                break
            at = (at + 1) & mask
        return at

    def add(self, content: bytes, code: int, copies: int, longest: int, doc_id: int | None) -> None:
        at = self._slot(content, code)
        if self.slots[at] >= 0:
            entry = self.entries[self.slots[at]]
            entry[2] += copies
            if self._before(longest, doc_id, entry[3], entry[4]):
                entry[3:] = [longest, doc_id]
            return
        self.slots[at] = len(self.entries)
        self.entries.append([content, code, copies, longest, doc_id])
        self.bytes += len(content)
        if 2 * len(self.entries) > len(self.slots):
            self.slots = np.full(2 * len(self.slots), -1, np.int64)
            for number, entry in enumerate(self.entries):
                self.slots[self._slot(entry[0], entry[1])] = number

    @staticmethod
    def _before(longest: int, doc_id: int | None, other: int, other_id: int | None) -> bool:
        if longest != other:
            return longest > other
        return doc_id is not None and (other_id is None or doc_id < other_id)


def _hash(content: bytes) -> int:
    return xxhash.xxh3_64_intdigest(content) >> 1


def _contents(table: ContentTable) -> pa.RecordBatch:
    content, code, copies, longest, doc_id = zip(*table.entries, strict=True)
    n = len(content)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_id, pa.int64()), pa.nulls(n, pa.binary()), pa.array(content, pa.binary()),
         pa.array(code, pa.int64()), pa.array(map(len, content), pa.int64()),
         pa.array(copies, pa.int64()), pa.array(longest, pa.int64())],
        ["doc_id", "text_sha256", "content", "hash", "size", "copies", "longest"])


def _normalised(docs: DataFrame, bucket_bytes: int) -> DataFrame:
    """A member row for every document, and each task's distinct contents with totals."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ContentTable()
        for batch in batches:
            digests = []
            for doc_id, text, length in zip(
                    batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(),
                    batch.column(2).to_pylist(), strict=True):
                content = (text or b"").translate(None, WHITE_SPACE)
                digests.append(hashlib.sha256(content).digest())
                table.add(content, _hash(content), 1, length, doc_id)
                if table.bytes > bucket_bytes:
                    yield _contents(table)
                    table = ContentTable()
            n = len(digests)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(digests, pa.binary()), pa.nulls(n, pa.binary()),
                 *[pa.nulls(n, pa.int64())] * 4],
                ["doc_id", "text_sha256", "content", "hash", "size", "copies", "longest"])
        if table.entries:
            yield _contents(table)

    return docs.mapInArrow(run, SPILL)


def _add_all(table: ContentTable, batch: pa.RecordBatch) -> None:
    columns = [batch.column(batch.schema.get_field_index(name)).to_pylist()
               for name in ("content", "hash", "copies", "longest", "doc_id")]
    for row in zip(*columns, strict=True):
        table.add(*row)


def _combined(contents: DataFrame, bucket_bytes: int) -> DataFrame:
    """Merge equal contents that lie in the same file split, before the next partitioning."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ContentTable()
        for batch in batches:
            _add_all(table, batch)
            if table.bytes > bucket_bytes:
                yield _contents(table)
                table = ContentTable()
        if table.entries:
            yield _contents(table)

    return contents.mapInArrow(run, SPILL)


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The groups of one bucket, by a table over all of its contents."""
    table = ContentTable()
    for batch in batches:
        _add_all(table, batch)
    content, _, copies, _, doc_id = zip(*table.entries, strict=True)
    yield pa.RecordBatch.from_arrays(
        [pa.array([hashlib.sha256(c).digest() for c in content], pa.binary()),
         pa.array(doc_id, pa.int64()), pa.array(copies, pa.int64())],
        ["text_sha256", "keep_id", "group_size"])


def exact_duplicates(docs: DataFrame, bucket_bytes: int = 16 << 20) -> DataFrame:
    """Group the rows of ``docs(doc_id, text, ...)`` whose texts agree but for ASCII white space.

    Returns one row per document: ``doc_id``, ``keep_id`` (the document that
    stays: the longest original text, then the smallest id), ``group_size``,
    ``kept`` and ``text_sha256`` (of the text without white space). A bucket
    holds ``bucket_bytes`` of distinct content at most, or one single text.

    Tasks merge equal texts before they spill, so thousands of copies reach a
    bucket as one row for each task. Null counts as empty. A null ``doc_id``
    stays only where its group has no other. Rows that repeat a ``doc_id``
    share its verdict. Further columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text",
                        F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("length"))
    spilled = stored(_normalised(texts, bucket_bytes), "spill")
    contents = spilled.where("hash is not null")
    groups, level = None, 0
    while True:
        total = contents.agg(F.sum("size")).first()[0] or 0
        count = max(1, -(-2 * total // bucket_bytes))
        placed = contents.withColumn("bucket", F.pmod(F.xxhash64("hash", F.lit(level)), F.lit(count)))
        large = stored(placed.groupBy("bucket").agg(
            F.sum("size").alias("bytes"), F.min("hash").alias("lo"), F.max("hash").alias("hi"))
            .where((F.col("bytes") > bucket_bytes) & (F.col("lo") < F.col("hi")))
            .select("bucket"), "large-buckets")
        fits = placed.join(large, "bucket", "left_anti")
        settled = fits.groupBy("bucket").applyInArrow(_settle, GROUPS)
        groups = settled if groups is None else groups.union(settled)
        if large.isEmpty():
            break
        rest = placed.join(large, "bucket", "left_semi").drop("bucket").select(contents.columns)
        contents = stored(_combined(rest, bucket_bytes), "spill")
        level += 1
    groups = stored(groups, "groups")
    members = spilled.where("hash is null").select("doc_id", "text_sha256")
    return members.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("text_sha256")).alias("text_sha256"))
