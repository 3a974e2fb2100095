"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.llm.exact_duplicates import exact_duplicates
from roomcast.llm.mixing import mixed_order
from roomcast.llm.near_duplicates import near_duplicates
from roomcast.llm.piece_codec import encode_texts, read_model
from roomcast.llm.quality_classifier import fit_quality, with_quality_score
from roomcast.llm.storage import read_documents, stored

MIN_QUALITY = 0.7


def _kept(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose verdict is to stay; ids may be null."""
    stays = verdicts.where("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(stays, docs["doc_id"].eqNullSafe(stays["kept_id"]), "left_semi")


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labels rejects."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    network = fit_quality(docs, labels, F.lit(True))
    return with_quality_score(docs, network, "quality_score_").where(
        F.col("quality_score_") >= MIN_QUALITY).select(docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that differs in white space at most."""
    return _kept(docs, exact_duplicates(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its 5-word shingles."""
    return _kept(docs, near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sort the documents so that sources alternate by their target weights."""
    places = mixed_order(docs).groupBy(F.col("doc_id").alias("mixed_id")).agg(
        F.min(F.struct("slot", "place")).alias("mixed_place"))
    return docs.join(places, docs["doc_id"].eqNullSafe(places["mixed_id"])).orderBy(
        "mixed_place").select(*[docs[c] for c in docs.columns])


def _texts_with_position(docs: DataFrame) -> tuple[DataFrame, int]:
    """``doc_id``, ``text`` and ``position``, the number of each row in the files that ``docs`` was written to.

    Spark reads files by size, not by name, so the order of a sorted table has
    to be taken from the names of its files and the places of rows in them.
    Also returns the number of rows.
    """
    sizes = docs.groupBy(F.col("_metadata.file_name").alias("file")).count().collect()
    offsets, total = [], 0
    for file, rows in sorted(sizes, key=lambda r: (len(r["file"]), r["file"])):
        offsets.append((file, total))
        total += rows
    files = docs.sparkSession.createDataFrame(offsets, "file string, offset long")
    rows = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"),
                       F.col("_metadata.row_index").alias("row"))
    return rows.join(F.broadcast(files), "file").select(
        "doc_id", "text", (F.col("offset") + F.col("row")).alias("position")), total


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of each document and its ``position`` in the mix, in that order.

    ``docs`` must come from the Parquet files of the mix, which hold the order. Texts are
    encoded where they lie, and only their ids move. As positions have no gaps, each row's
    partition follows from its position; a plain sort would encode twice, to sample the order first.
    """
    texts, total = _texts_with_position(docs)
    key = F.struct("doc_id", "position").alias("doc_id")
    encoded = encode_texts(texts.select(key, "text"), read_model()).select("doc_id.doc_id", "doc_id.position", "ids")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = F.floor(F.col("position") * parts / max(total, 1)).cast("int")
    return encoded.repartitionById(parts, part).sortWithinPartitions("position")


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("exact dedup", drop_exact_duplicates),
    ("near dedup", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents, each stored before the next one reads it."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
