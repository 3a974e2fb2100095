"""Quality rules for documents, and verdicts on whole hosts from how often they fail."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomcast.llm.storage import stored

SPACES = r"[\x20\x09-\x0D]+"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that occur twice or more.

    Windows are sorted by hash with their positions, so that equal ones are
    neighbours; then each repeated window adds the words that the repeated
    window before it does not hold.
    """
    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                          lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = _bound(placed, lambda s: F.filter(s, lambda x, i: (
            (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"])).eqNullSafe(F.lit(True))))
        places = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        return _bound(places, lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))),
            F.lit(0), lambda total, x: total + x))

    return _bound(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0)
                  .otherwise(covered(h)))


def document_measures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and the counts that the rules use, over each whole text.

    ``n_words``; ``word_chars`` (characters in words); ``n_symbols`` (of
    ``#*$%&|<>``); ``n_dup_lines`` (lines with a word that equal an earlier one);
    ``n_repeat_words`` (words in 3-word windows that occur twice or more). Words
    are parted by ASCII white space. Null texts count 0 throughout.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    size = F.char_length(text)
    counts = _bound(words, lambda w: F.struct(F.size(w).alias("n_words"),
                                              _repeated_words(w).alias("n_repeat_words")))
    measured = docs.select(
        "doc_id", "source", counts.alias("c"),
        F.char_length(F.regexp_replace(text, SPACES, "")).alias("word_chars"),
        (size - F.char_length(F.regexp_replace(text, "[#*$%&|<>]", ""))).alias("n_symbols"),
        _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))
    return measured.select("doc_id", "source", F.col("c.n_words").cast("long").alias("n_words"), *[
        F.col(name).cast("long").alias(name.rpartition(".")[2])
        for name in ("word_chars", "n_symbols", "n_dup_lines", "c.n_repeat_words")])


def host_verdicts(judged: DataFrame, max_failure_rate: float) -> DataFrame:
    """One row per host: ``host``, ``failure_rate`` (shrunk) and ``host_failed``.

    A beta prior is fitted to the rates of all hosts by their mean and spread.
    It draws the rate of a host with few documents to the overall mean, so that
    a small host is not condemned for a few bad pages.
    """
    hosts = stored(judged.groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.col("rule_failed").cast("long")).alias("failed")), "hosts")
    rate = F.col("failed") / F.col("n")
    mean, spread, inverse = (hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n"))).first()
                             or (None, None, None))
    mean, spread = min(max(mean or 0.0, 1e-6), 1 - 1e-6), spread or 0.0
    noise = mean * (1 - mean) * (inverse or 0.0)  # spread that chance alone gives
    strength = max(mean * (1 - mean) / max(spread - noise, 1e-6) - 1, 1.0)
    shrunk = (F.col("failed") + mean * strength) / (F.col("n") + strength)
    return hosts.select("host", shrunk.alias("failure_rate"),
                        (shrunk > max_failure_rate).alias("host_failed"))


def apply_quality_rules(docs: DataFrame, min_words: int = 50, max_repeated_percent: int = 50,
                        max_symbols_percent: int = 10, max_host_failure_rate: float = 0.5
                        ) -> DataFrame:
    """Judge every row of ``docs(doc_id, text, source, ...)`` by its text and its host.

    Returns the measures of :func:`document_measures`, ``base_failed`` (too few
    words, or too many repeated ones), ``rule_failed`` (that, or more symbols
    than ``max_symbols_percent`` of the word characters), the host's shrunk
    ``failure_rate`` and ``kept``: false if the text fails the base rules or if
    its host fails more often than ``max_host_failure_rate``. ``source`` is the host; null sources
    are one host. An empty table gives an empty result. Other columns are
    ignored, and rows that repeat a ``doc_id`` are judged one by one.
    """
    base = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    symbols = 100 * F.col("n_symbols") > max_symbols_percent * F.col("word_chars")
    judged = stored(document_measures(docs).withColumns({
        "host": F.coalesce(F.col("source").cast("string"), F.lit("")),
        "base_failed": base, "rule_failed": base | symbols}).drop("source"), "judged")
    hosts = stored(host_verdicts(judged, max_host_failure_rate), "host-verdicts")
    return judged.join(hosts, "host").withColumn(
        "kept", ~F.col("base_failed") & ~F.col("host_failed")).drop("host", "host_failed")
