import hashlib
import random
import tracemalloc
from itertools import combinations

import pytest

from roomcast.llm.components import connected_components
from roomcast.llm.exact_duplicates import exact_duplicates
from roomcast.llm.near_duplicates import _table_keys, near_duplicates
from roomcast.llm.shingles import WordHasher
from tests.llm.helpers import ODD, SCHEMA, documents, split, words


def shingles(text, size):
    w = [x.lower() if x.isascii() else x for x in split(text)]
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def components(nodes, edges):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = components({n for e in edges[:-2] for n in e}, edges[:-2])
    assert {r["node"]: r["component"] for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_match_brute_force(spark, size):
    rng = random.Random(size)
    texts = list(ODD)
    for group in range(12):
        base = words(group, 150)
        for copy in range(6):
            changed = list(base)
            for _ in range(copy):
                changed[rng.randrange(150)] = f"new{rng.random()}"
            texts.append(" ".join(changed))
        texts.append("  ".join(base).upper())
    sets = [shingles(t, size) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = components(range(len(texts)), links)
    got = {r["doc_id"]: r for r in near_duplicates(documents(spark, texts), size).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == want
    assert all(r["n_shingles"] == len(sets[i]) for i, r in got.items())
    assert all(r["kept"] == (i == want[i]) for i, r in got.items())


def test_links_are_found_among_many_similar_texts_without_any(spark):
    rng = random.Random(9)
    page = words(77, 400)

    def edited(text, changes):
        text = list(text)
        for at in rng.sample(range(0, 400, 5), changes):
            text[at] = f"new{rng.random()}"
        return text

    singles = [edited(page, 7) for _ in range(400)]
    texts = [" ".join(t) for t in singles + [edited(t, 7) for t in singles[:12]]]
    sets = [shingles(t, 5) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2)
             if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(documents(spark, texts)).collect()}
    assert len(links) >= 12 and got == components(range(len(texts)), links)


def test_sets_without_a_common_pair_of_bands_take_no_table(spark):
    sets = [(1, [10, 11], [20, 21]), (2, [10, 12], [22, 21]), (3, [10, 13], [23, 24]), (4, [14, 15], [25, 26])]
    keys = _table_keys(spark.createDataFrame(sets, "set_id long, left array<long>, right array<long>"), 2)
    found = [(r["set_id"], r["key"]) for r in keys.collect()]
    assert sorted(s for s, _ in found) == [1, 2] and len({k for _, k in found}) == 1


@pytest.mark.parametrize("bucket_bytes", [2_000, 16 << 20])
def test_exact_duplicates_match_brute_force(spark, bucket_bytes):
    texts = ODD + [" ".join(words(i % 40, 30 + i % 3)) + " " * (i % 5) for i in range(300)]
    table = documents(spark, texts).repartition(5)
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault("".join(split(text)), []).append((-len(text or ""), i))
    got = exact_duplicates(table, bucket_bytes).collect()
    assert len(got) == len(texts)
    for r in got:
        content = "".join(split(texts[r["doc_id"]]))
        assert r["keep_id"] == min(groups[content])[1] and r["group_size"] == len(groups[content])
        assert r["kept"] == (r["doc_id"] == r["keep_id"])
        assert r["text_sha256"] == hashlib.sha256(content.encode()).hexdigest()


@pytest.mark.parametrize("operator", [near_duplicates, exact_duplicates])
def test_empty_tables_and_null_ids(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "same text here", None, None, None, None, None), (3, "same text here", *[None] * 5)]
    got = {r["doc_id"]: r["kept"] for r in operator(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {None: False, 3: True}


def test_hashing_words_takes_little_memory():
    texts = [b"some words " * 1000] * 600
    tracemalloc.start()
    try:
        assert sum(len(hashes) for hashes in WordHasher().all(texts)) == 2000 * len(texts)
        assert tracemalloc.get_traced_memory()[1] < 40e6
    finally:
        tracemalloc.stop()
