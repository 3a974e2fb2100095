import hashlib
import random
from fractions import Fraction
from itertools import permutations

import numpy as np
import pytest

from roomcast.llm.filter_audit import audit_filters, paths_through, text_failures
from roomcast.llm.line_duplicates import drop_shared_lines
from roomcast.llm.periodic_runs import find_runs, run_digests, runs_of
from tests.llm.helpers import ODD, SCHEMA, documents, split, words

# Made-up lines that several documents share, with odd white space and letters.
SHARED = ["This notice of forty characters and more is on every page", "  THIS notice of forty characters and more is on every page\t",
          "ÉCOLE " + "x" * 40, "école " + "x" * 40, "short line", "a line of exactly forty characters here!", ""]


def shared_lines(rows, min_docs):
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))

    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders.setdefault(key(line), set()).add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(held := holders.get(key(x), ())) < min_docs
                or doc_id == max(held, key=lambda i: (i is not None, i))]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


@pytest.mark.parametrize("hot_share", [1, 1000])
def test_shared_lines_match_brute_force(spark, hot_share):
    rng = random.Random(4)
    texts = ODD + ["\n".join(rng.choices([*SHARED, f"own line {i} " * 5], k=rng.randrange(12))) for i in range(60)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "\n".join(SHARED)), (20, texts[20]), (21, SHARED[0])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, line string")
    got = drop_shared_lines(docs, min_docs=5, hot_share=hot_share).select("doc_id", "n_lines", "n_dropped", "text", "keep")
    got = sorted(map(tuple, got.collect()), key=repr)
    assert sorted([r[:4] for r in got], key=repr) == sorted(shared_lines(rows, 5), key=repr)
    assert all(sum(length for _, length in keep) == n - gone for _, n, gone, _, keep in got)


def brute_runs(ids, min_words, min_periods):
    found = {}
    for period in range(1, len(ids) // min_periods + 1):
        equal = [i + period < len(ids) and ids[i] == ids[i + period] for i in range(len(ids))]
        for start in range(len(ids)):
            if equal[start] and not (start and equal[start - 1]):
                length = equal.index(False, start) - start + period
                if length >= max(min_words, min_periods * period):
                    found.setdefault((start, length), period)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize(("min_words", "min_periods"), [(24, 3), (6, 2), (5, 4)])
def test_runs_match_brute_force(min_words, min_periods):
    rng = random.Random(5)
    for _ in range(150):
        texts = []
        for _ in range(3):
            ids = []
            while len(ids) < 90:
                ids += (rng.choices(range(3), k=rng.randrange(1, 7)) * 30)[:rng.randrange(1, 50)]
            texts.append(ids)
        assert runs_of([np.array(x) for x in texts], min_words, min_periods) == [
            brute_runs(x, min_words, min_periods) for x in texts]


def test_runs_of_whole_documents(spark):
    # Made-up texts that repeat themselves.
    texts = [*ODD, "a b c " * 8, "x " + "a b c " * 8 + "a y", "a b " * 11 + "a", "a b " * 12 + " ".join(words(1, 30)) + " q" * 40]
    docs = documents(spark, texts)
    got = {r["doc_id"]: r for r in run_digests(find_runs(docs)).collect()}
    kept = {r["doc_id"]: r["text"] for r in find_runs(docs).collect()}
    for doc_id, text in enumerate(texts):
        found = split(text)
        runs = [(0, len(found), 2)] if text == ODD[9] else brute_runs(found, 24, 3)
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert kept[doc_id] == " ".join(w for i, w in enumerate(found) if i not in gone)
        most = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None,) * 3)
        row = got[doc_id]
        assert (row["n_runs"], row["start"], row["length"], row["period"]) == (len(runs), *most)
        assert row["exponent_milli"] == (1000 * most[1] // most[2] if runs else None)
        assert row["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()


def test_orders_through_each_edge():
    edges = paths_through(4)
    for (before, added), paths in edges.items():
        assert paths == sum(1 for order in permutations(range(4)) if any(
            order[k] == added and sum(1 << f for f in order[:k]) == before for k in range(4)))


def test_filter_audit_matches_replayed_orders(spark):
    rng = random.Random(6)
    rows = [(rng.choice("xy"), rng.random() < .5, rng.random() < .2, *(rng.choice([True, False, None]) for _ in "ABC"))
            for _ in range(300)]
    failures = spark.createDataFrame(rows, "part string, good boolean, toxic boolean, A boolean, B boolean, C boolean")
    got = {(r["part"], r["filter_order"], r["step"]): r for r in audit_filters(failures, list("ABC")).collect()}
    assert len(got) == 2 * 6 * 3
    for part in "xy":
        mine = [r for r in rows if r[0] == part]
        removals = dict.fromkeys("ABC", 0)
        for order in permutations("ABC"):
            left = mine
            for step, name in enumerate(order, 1):
                at = 3 + "ABC".index(name)
                gone, failing = [r for r in left if r[at]], [r for r in mine if r[at]]
                left = [r for r in left if not r[at]]
                removals[name] += len(gone)
                row = got[part, "".join(order), step]
                assert tuple(row[3:9]) == (
                    len(left), len(gone), len(failing) - len(gone), sum(sum(map(bool, r[3:])) == 1 for r in failing),
                    sum(r[1] for r in gone), sum(r[2] for r in gone))
        assert all(row["shapley"] == removals[row["filter_order"][row["step"] - 1]]
                   for row in got.values() if row["part"] == part)


def test_failures_of_odd_texts(spark):
    texts = [*ODD, "a b c d $", "Word " * 250, " ".join(f"w{i}" for i in range(200))]
    rows = [(i, t, None, "e", 1, 1, 1) for i, t in enumerate(texts)]
    rows += [(None, "one", None, "e", 1, 1, 1), (3, "one", None, "e", 1, 1, 1), (99, None, None, None, 1, 1, 1)]
    # Made-up labels with a repeated document.
    labels = spark.createDataFrame([(3, 0, None), (3, 1, 0), (500, 1, 1)], "doc_id long, quality int, toxic int")
    got = text_failures(spark.createDataFrame(rows, SCHEMA), labels).collect()
    assert len(got) == len(rows) and sum(r["good"] for r in got) == 2 and not any(r["toxic"] for r in got)
    assert sum(r["E"] for r in got) == 3  # the second "one", and the two later texts without a character
    assert sum(not r["A"] for r in got) == 3 and sum(r["D"] for r in got) == 1
    assert [r["part"] for r in got].count("") == 1


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert drop_shared_lines(empty).isEmpty() and find_runs(empty).isEmpty()
    assert audit_filters(text_failures(empty, labels), list("ABCDE")).isEmpty()
