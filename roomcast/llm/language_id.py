"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams in order. A text is ranked
in the same way, and goes to the language whose order its own is least out of
place with.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
CHUNK = 1 << 20
BORDER = np.uint64(1)  # a code point that is no letter


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """All 1-, 2- and 3-grams of the words of a text with their counts.

    Letters are lower-cased; everything else is a word border, written 1. An
    n-gram is its code points of 21 bits each in one integer. Long texts are
    counted in chunks that overlap by two characters, and added up.
    """
    totals: tuple[np.ndarray, np.ndarray] | None = None
    previous = np.array([BORDER])
    for start in range(0, len(text) + 1, CHUNK):
        piece = text[start:start + CHUNK].lower()
        letters = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        known = {c: c.isalpha() for c in set(piece)}
        other = np.array([ord(c) for c, letter in known.items() if not letter], np.uint64)
        letters = np.where(np.isin(letters, other), BORDER, letters) if len(other) else letters
        last = start + CHUNK > len(text)
        line = np.concatenate((previous, letters, np.repeat(BORDER, int(last))))
        keep = np.ones(len(line), bool)
        keep[1:] = (line[1:] != BORDER) | (line[:-1] != BORDER)  # one border between words
        line = line[keep]
        old = 0 if start == 0 else len(previous)
        one = line[old:]
        two = (line[:-1] << np.uint64(21) | line[1:])[max(0, old - 1):]
        three = (line[:-2] << np.uint64(42) | line[1:-1] << np.uint64(21) | line[2:])[max(0, old - 2):]
        middle = (three >> np.uint64(21)) & np.uint64((1 << 21) - 1)
        grams = np.concatenate((one[one != BORDER], two, three[middle != BORDER]))
        found = np.unique(grams, return_counts=True)
        if totals is None:
            totals = found
        else:
            both = np.concatenate((totals[0], found[0]))
            values, at = np.unique(both, return_inverse=True)
            totals = values, np.bincount(at, np.concatenate((totals[1], found[1]))).astype(np.int64)
        previous = line[-2:]
    return totals


def ranked(grams: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` most frequent n-grams in order; ties go by the n-gram's value."""
    return grams[np.lexsort((grams, -counts))[:length]]


@dataclass
class LanguageProfiles:
    """``ranks[g, l]``: the place of n-gram ``grams[g]`` in language ``l``, or ``length``."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    length: int

    @classmethod
    def of(cls, profiles: dict[str, np.ndarray], length: int) -> LanguageProfiles:
        languages = sorted(profiles)
        grams = np.unique(np.concatenate([*profiles.values(), np.empty(0, np.uint64)]))
        ranks = np.full((len(grams) + 1, len(languages)), length, np.int32)
        for column, language in enumerate(languages):
            order = profiles[language]
            ranks[np.searchsorted(grams, order), column] = np.arange(len(order))
        return cls(languages, grams, ranks, length)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a score: how far its distance lies below the largest possible."""
        if not text or not self.languages:
            return UNKNOWN, 0.0
        grams, counts = gram_counts(text)
        if not (grams >> np.uint64(21) == 0).any():  # no single letter
            return UNKNOWN, 0.0
        order = ranked(grams, counts, self.length)
        at = np.searchsorted(self.grams, order)
        at[at == len(self.grams)] = 0
        at = np.where(self.grams[at] == order, at, len(self.grams))
        known = self.ranks[at]
        apart = np.abs(known - np.arange(len(order))[:, None])
        distance = np.where(known == self.length, self.length, apart).sum(0)
        best = int(distance.argmin())
        return self.languages[best], float(1 - distance[best] / (self.length * len(order)))


def fit_languages(docs: DataFrame, usable: Column, profile_length: int = 400,
                  sample_rows: int = 2000, sample_chars: int = 50_000) -> LanguageProfiles:
    """Profiles of all languages in the rows of ``docs(doc_id, text, lang)`` where ``usable`` holds.

    Each language is learned from at most ``sample_rows`` texts of up to
    ``sample_chars`` characters, chosen by the hash of their id. Texts are
    counted on the executors; only the profiles reach the driver. Null texts and
    languages teach nothing.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, list] = {}
        for batch in batches:
            for language, text in zip(batch["lang"], batch["text"], strict=True):
                totals.setdefault(language, []).append(gram_counts(text))
        for language, found in totals.items():
            grams, at = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([c for _, c in found])).astype(np.int64)
            yield pd.DataFrame({"lang": language, "gram": grams.astype(np.int64), "n": counts})

    rows = docs.where(usable & F.col("lang").isNotNull() & (F.length("text") <= sample_chars))
    # Hash thresholds keep a sample of each language without sorting the language.
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                           for x in (lang, min(1.0, sample_rows / n))]) if sizes else F.lit(None)
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)
                        ) if sizes else rows
    counted = chosen.select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
    place = F.struct((-F.col("n")).alias("n"), "gram")
    best = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).groupBy("lang").agg(
        F.slice(F.sort_array(F.collect_list(place)), 1, profile_length).alias("top")).collect()
    return LanguageProfiles.of({r["lang"]: np.array([t["gram"] for t in r["top"]], np.uint64)
                                for r in best}, profile_length)


def with_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for the whole text of every row.

    Null texts and texts without a letter get ``und`` with a score of 0. If two
    languages are equally near, the alphabetically first one wins. Further
    columns, such as a language given with the text, are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [profiles.predict(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    source = docs.select("doc_id", "text")
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
