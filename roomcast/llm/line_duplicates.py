"""Lines that many documents share, as a compressed bitmap of kept lines for each document.

Lines travel as hashes, range-partitioned and sorted by document and position,
so one pass over each partition sees the first holder of a line before all
others. Texts move once, to meet the bitmaps.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomcast.llm.storage import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
LINE = ["high", "low"]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """A row for each line that is long enough: its document, position and 128-bit hash."""
    lines = docs.select("doc_id", F.hash("text").alias("version"), F.posexplode(_lines(F.col("text"))))
    stripped = lines.select("doc_id", "version", F.col("pos").alias("position"),
                            F.btrim("col", F.lit(WHITE_SPACE)).alias("line"))
    key = F.translate("line", ascii_uppercase, ascii_lowercase)
    return stripped.where(F.char_length("line") >= min_chars).select(
        "doc_id", "version", "position", F.xxhash64(key).alias("high"), F.xxhash64(F.lit(1), key).alias("low"))


def _dropped_lines(lines: DataFrame, min_docs: int, hot_share: int) -> DataFrame:
    """The rows of ``lines`` that go: all but those of a shared line's largest ``doc_id``.

    A line with more than one in ``hot_share`` of all rows is judged by totals
    that tasks combine before the shuffle. There are fewer than ``hot_share``
    such lines, so their verdicts are broadcast. All others are range-partitioned.
    """
    most = lines.count() // hot_share
    hot = F.broadcast(lines.groupBy(LINE).count().where(F.col("count") > most).select(LINE))
    unnamed = F.max(F.col("doc_id").isNull().cast("int"))
    totals = stored(lines.join(hot, LINE).groupBy(LINE).agg(
        F.max("doc_id").alias("first"), (F.count_distinct("doc_id") + unnamed).alias("docs")), "hot-lines")
    shared = F.broadcast(totals.where(F.col("docs") >= min_docs).select(*LINE, "first"))
    of_hot = lines.join(shared, LINE).where(~F.col("doc_id").eqNullSafe(F.col("first")))

    spread = lines.join(F.broadcast(totals.select(LINE)), LINE, "left_anti").repartitionByRange(*LINE)
    by_line = Window.partitionBy(LINE)
    holder = F.dense_rank().over(by_line.orderBy(F.desc("doc_id")))
    ranked = spread.sortWithinPartitions(*LINE, F.desc("doc_id"), "position").withColumn("holder", holder)
    others = ranked.withColumn("docs", F.max("holder").over(by_line)).where(
        (F.col("holder") > 1) & (F.col("docs") >= min_docs))
    columns = ["doc_id", "version", "position"]
    return of_hot.select(columns).union(others.select(columns))


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, hot_share: int = 1000) -> DataFrame:
    """Find the lines of ``docs(doc_id, text, ...)`` that ``min_docs`` documents or more hold.

    Returns one row per document: ``doc_id``, ``n_lines``, ``n_dropped``,
    ``keep`` (the bitmap of kept lines, as runs ``(start, length)``) and
    ``text`` (the kept lines). Lines are compared without white space around
    them and without regard to the case of A-Z; those under ``min_chars``
    characters always stay. A shared line stays in the document with the
    largest ``doc_id`` alone, as often as that holds it.

    A null or empty text has one empty line. A null ``doc_id`` counts as one
    document, smaller than all others. Rows that repeat a ``doc_id`` count as
    one document too, but each has its own bitmap. An empty table gives an empty result.
    Further columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    lines = stored(_line_hashes(docs, min_chars), "line-hashes")
    gone = _dropped_lines(lines, min_docs, hot_share).groupBy(
        F.col("doc_id").alias("gone_id"), F.col("version").alias("gone_version")).agg(
        F.sort_array(F.collect_set("position")).alias("gone"))
    marked = docs.join(gone, docs["doc_id"].eqNullSafe(gone["gone_id"]) & (F.hash("text") == F.col("gone_version")),
                       "left").select("doc_id", _lines(F.col("text")).alias("lines"),
                                      F.coalesce("gone", F.array().cast("array<int>")).alias("gone"))
    between = F.zip_with(F.concat(F.array(F.lit(-1)), "gone"), F.concat("gone", F.array(F.size("lines"))),
                         lambda a, b: F.struct((a + 1).alias("start"), (b - a - 1).alias("length")))
    kept = marked.withColumn("keep", F.filter(between, lambda run: run["length"] > 0))
    pieces = F.transform("keep", lambda run: F.array_join(
        F.slice("lines", run["start"] + 1, run["length"]), "\n"))
    return kept.select("doc_id", F.size("lines").cast("long").alias("n_lines"),
                       F.size("gone").cast("long").alias("n_dropped"), "keep",
                       F.array_join(pieces, "\n").alias("text"))
