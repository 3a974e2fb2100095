"""How document filters interact: what each removes after any set of others.

The sets of filters applied so far form a lattice. An edge leads from a set to
the one with a further filter, and carries the documents which that filter
then removes. A filter order is a path through the lattice. Counting the
orders that reach an edge's start and those that leave its end gives the
number of orders through it, so sums over all orders need no list of them.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomcast.llm.storage import stored

MEASURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def paths_through(filters: int) -> dict[tuple[int, int], int]:
    """For each edge ``(set before, filter)`` the number of filter orders that use it.

    Sets are bit masks. A forward pass counts the orders that reach each set
    and a backward pass those that go on from it to the full one.
    """
    full = (1 << filters) - 1
    reach, leave = {0: 1}, {full: 1}
    for state in range(1, full + 1):
        reach[state] = sum(reach[state ^ (1 << f)] for f in range(filters) if state >> f & 1)
    for state in range(full - 1, -1, -1):
        leave[state] = sum(leave[state | (1 << f)] for f in range(filters) if not state >> f & 1)
    return {(state, f): reach[state] * leave[state | (1 << f)]
            for state in range(full) for f in range(filters) if not state >> f & 1}


def repeats_smaller_id(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, content, ...)`` with ``repeated``: a smaller ``doc_id`` has the same content.

    Tasks find the smallest id of a content before the shuffle, and documents
    are then looked up by content and id together, so many copies of one text
    spread over all tasks. A document without an id repeats nothing.
    """
    first = docs.where("doc_id is not null").groupBy("content").agg(F.min("doc_id").alias("doc_id"))
    return docs.join(first.withColumn("is_first", F.lit(True)), ["content", "doc_id"], "left").withColumn(
        "repeated", F.col("doc_id").isNotNull() & F.col("is_first").isNull()).drop("is_first")


def text_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What five usual filters say of ``docs(doc_id, text, lang, ...)``.

    Returns ``part`` (the language; null counts as empty), ``good`` and
    ``toxic`` (from ``labels(doc_id, quality, toxic)``, false without a label)
    and whether each filter fails the document: ``A`` under 200 words, ``B``
    fewer than half of the words distinct, ``C`` over 3% capitals A-Z, ``D``
    any of ``#$%&*|``, ``E`` same text as a smaller ``doc_id``. Null texts count as empty.
    Where labels repeat a ``doc_id``, any positive one counts.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    counted = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("content"), F.char_length(text).alias("chars"),
        F.char_length(F.regexp_replace(text, "[^A-Z]+", "")).alias("capitals"), text.rlike(r"[#$%&*|]").alias("D"),
        F.transform(F.array(words), lambda w: F.struct(
            F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))[0].alias("words"))
    judged = stored(counted.select(
        "doc_id", "part", "content", (F.col("words.all") < 200).alias("A"),
        (100 * F.col("words.distinct").cast("long") < 50 * F.col("words.all").cast("long")).alias("B"),
        (100 * F.col("capitals").cast("long") > 3 * F.col("chars").cast("long")).alias("C"), "D"), "judged-texts")
    marks = labels.groupBy(F.col("doc_id").cast("long")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    none = F.lit(False)
    return repeats_smaller_id(judged).withColumnRenamed("repeated", "E").join(marks, "doc_id", "left").select(
        "part", F.coalesce("good", none).alias("good"), F.coalesce("toxic", none).alias("toxic"), *"ABCDE")


def audit_filters(failures: DataFrame, filters: list[str]) -> DataFrame:
    """Audit ``failures(part, good, toxic, <filters>)``, whose filter columns say who fails.

    Returns a row for each ``part``, ``filter_order`` (names joined, applied
    left to right) and ``step``, with counts of documents within the part:
    ``kept`` after the step, ``removed`` in it, ``redundant`` (failing its
    filter but removed earlier), ``unique_fails`` (failing no other filter),
    ``good_lost`` and ``toxic_lost`` (removed in it), and ``shapley``: what its
    filter removes, summed over all orders. Null failures count as passes.
    The result has ``n! * n`` rows a part, so keep to a handful of filters. An empty
    table gives an empty result.
    """
    failed = sum((F.coalesce(F.col(name), F.lit(False)).cast("int") * (1 << f) for f, name in enumerate(filters)),
                 F.lit(0))
    patterns = failures.groupBy("part", failed.alias("failed"), "good", "toxic").count()
    through = paths_through(len(filters))
    edges = F.explode(F.array(*[F.struct(F.lit(state).alias("before"), F.lit(f).alias("filter"),
                                         F.lit(paths).alias("paths")) for (state, f), paths in through.items()]))
    at = patterns.select("*", edges.alias("edge")).select("*", "edge.*")
    own = F.expr("shiftleft(1, filter)")
    fails, earlier = F.col("failed").bitwiseAND(own) != 0, F.col("failed").bitwiseAND(F.col("before")) != 0

    def documents(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    removed = fails & ~earlier
    measured = at.groupBy("part", "before", "filter", "paths").agg(
        documents(~fails & ~earlier).alias("kept"), documents(removed).alias("removed"),
        documents(fails & earlier).alias("redundant"), documents(F.col("failed") == own).alias("unique_fails"),
        documents(removed & F.col("good")).alias("good_lost"), documents(removed & F.col("toxic")).alias("toxic_lost"))
    steps = [("".join(filters[f] for f in order), step + 1, sum(1 << f for f in order[:step]), order[step])
             for order in permutations(range(len(filters))) for step in range(len(filters))]
    orders = failures.sparkSession.createDataFrame(steps, "filter_order string, step int, before int, filter int")
    shapley = F.sum(F.col("removed") * F.col("paths")).over(Window.partitionBy("part", "filter"))
    return measured.withColumn("shapley", shapley).join(F.broadcast(orders), ["before", "filter"]).select(
        "part", "filter_order", "step", *MEASURES, "shapley")
