"""Small document tables with odd rows. All texts are made up for the tests."""

import random
import re

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, hash long, key long"


def documents(spark, texts, sources=("a",), lang=None):
    """Documents with further columns whose names clash with ones the operators use."""
    rows = [(i, t, sources[i % len(sources)], lang, None, 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(seed, n, vocabulary=3000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


ODD = [None, "", " \t\n", "one", "one", "ONE", "two words", "é中😀 x y", "x" * 30_000, "a b " * 20_000]
