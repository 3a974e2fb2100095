import math
import random
import re
from collections import Counter

import pytest

from pyspark.sql import functions as F
from roomcast.llm import language_id
from roomcast.llm.language_id import fit_languages, with_language
from roomcast.llm.personal_data import find_personal_data, sanitised, span_digests
from roomcast.llm.quality_classifier import fit_quality, train, with_quality_score
from roomcast.llm.quality_rules import apply_quality_rules
from tests.llm.helpers import ODD, SCHEMA, documents, split, words

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measures(text):
    w = split(text)
    windows = Counter(zip(w, w[1:], w[2:], strict=False))
    held = {i + k for i, x in enumerate(zip(w, w[1:], w[2:], strict=False)) if windows[x] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if split(x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(held))


def test_rule_measures_match_brute_force(spark):
    rng = random.Random(1)
    made = ["".join(rng.choices(["a ", "b ", "c\t", "\n", "#x ", "é "], k=rng.randrange(120))) for _ in range(200)]
    texts = ODD + made
    for r in apply_quality_rules(documents(spark, texts, (None, "h1"))).collect():
        assert tuple(r[m] for m in MEASURES) == measures(texts[r["doc_id"]])


def test_bad_hosts_take_their_documents_along_but_small_ones_do_not(spark):
    good, bad = " ".join(f"word{i}" for i in range(60)), "too short"
    rows = [(i, bad if i % 10 else good, "farm") for i in range(200)]
    rows += [(1000 + i, good, f"site{i % 20}") for i in range(400)]
    rows += [(2000, bad, "tiny"), (2001, good, "tiny")]
    got = {r["doc_id"]: r for r in apply_quality_rules(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not got[0]["base_failed"] and not got[0]["kept"]
    assert got[2001]["kept"] and not got[2000]["kept"]
    assert all(got[1000 + i]["kept"] for i in range(400))


# Made-up personal data, none of it real.
PARTS = ["joe@x.org", "@", ".", "1", "12", "255.", "256", "1.2.3.4", "+1", " ", "-", "_", "é😀", "(",
         "4918187128635271", "4918 1871 2863 5271", "a.b", "%", "\n", "+44 20 7946 0000"]
KINDS = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+){3}"),
         ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")]


def valid(kind, value):
    digits = re.sub(r"[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "phone":
        return 8 <= len(digits) <= 15
    total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return kind == "email" or 16 <= len(digits) <= 19 and total % 10 == 0


def test_personal_data_spans_match_brute_force(spark):
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choices(PARTS, k=rng.randrange(20))) for _ in range(800)]
    texts += ["1 " * 30_000, "a." * 30_000 + "@b" + ".c" * 30_000]
    for r in span_digests(find_personal_data(documents(spark, texts), threshold=2)).collect():
        text = texts[r["doc_id"]] or ""
        assert r["spans"] == ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in KINDS
                                      for m in re.finditer(p, text) if valid(k, m.group()))


def test_terms_that_give_an_address_away_are_removed(spark):
    texts = [f"{w} Zorblatt wrote {v} from joe@x.org" for w, v in
             [("alpha", "beta"), ("gamma", "about"), ("delta", "things"), ("kappa", "nothing")]]
    texts += [f"{w} wrote about things, nothing from alpha beta gamma delta kappa" for w in words(1, 30)]
    docs = documents(spark, texts)
    got = {r["doc_id"]: r["text"] for r in sanitised(docs, find_personal_data(docs)).collect()}
    assert got[0] == "alpha  wrote beta from [EMAIL]" and got[9] == texts[9]


def test_revealing_terms_match_brute_force(spark):
    # Made-up texts, some with invented addresses. Names stand far from them, and some texts are copies.
    rng = random.Random(5)
    texts = []
    for i in range(300):
        body = words(i, 30, 60)
        body = ["".join(chr(97 + int(d)) for d in w[1:].zfill(3)) for w in body]
        if i % 6 == 0:
            who = rng.randrange(12)
            body = [f"Name{'abcdefghijkl'[who]},", *body, f"p{who}@x.org", *([f"q{who}@y.org"] if who % 3 else [])]
        texts += [" ".join(body)] * rng.choice([1, 1, 1, 4])
    held = {t: set(re.findall(r"\S+@\S+", t)) for t in texts if "@" in t}
    free = {t: set(re.findall(r"(?<!\S)[a-z]{3,}(?=[.,;:!?]?(?!\S))", t.lower())) for t in held}
    every = Counter(w for t in texts for w in set(re.findall(r"[a-z]{3,}", t.lower())))
    for t in held:
        for w in free[t]:
            every[w] -= texts.count(t) - 1
    want = {}
    for t in held:
        for e in held[t]:
            share = sum(e in x for x in held.values()) / len(texts)
            for w in free[t]:
                both = sum(e in held[x] and w in free[x] for x in held)
                given = (both + share) / (every[w] + 1)
                if both > 1 and given > share and math.log2(given / share) >= 0.8 * math.log2(1 / share):
                    want.setdefault(t, set()).add(w)
    assert sum(any(w.startswith("name") for w in found) for found in want.values()) > len(held) / 2
    for r in find_personal_data(documents(spark, texts)).collect():
        assert {s["value"].lower() for s in r["term"]} == want.get(texts[r["doc_id"]], set())


@pytest.mark.parametrize("text", ["", "a", "A bb, ccc! é", "  to be or not to be  ", "ab1cd\n" * 50])
def test_character_groups_keep_word_borders(text, monkeypatch):
    monkeypatch.setattr(language_id, "CHUNK", 7)
    line = "\1" + "".join(c if c.isalpha() else "\1" for c in text.lower()) + "\1"
    line = re.sub("\1+", "\1", line)
    want = Counter(line[i:i + n] for n in (1, 2, 3) for i in range(len(line) - n + 1))
    want = {g: n for g, n in want.items() if g != "\1" and (len(g) < 3 or g[1] != "\1")}
    grams, counts = language_id.gram_counts(text)
    got = {"".join(chr(int(g) >> s & 0x1FFFFF) for s in (42, 21, 0) if int(g) >> s): int(n)
           for g, n in zip(grams, counts, strict=True)}
    assert got == want


def test_languages_on_held_out_texts(spark):
    vocabularies = {"xa": "tha shi mon ruk bel", "xb": "ouei çan dré loa üvi"}
    rng, rows = random.Random(3), []
    for i in range(200):
        lang = rng.choice(sorted(vocabularies))
        parts = vocabularies[lang].split()
        rows.append((i, " ".join("".join(rng.choices(parts, k=2)) for _ in range(12)), "s", lang, 1, 1, 1))
    docs = spark.createDataFrame(rows, SCHEMA)
    profiles = fit_languages(docs, F.col("doc_id") % 4 != 2)
    got = {r["doc_id"]: r["lang_pred"] for r in with_language(docs, profiles).collect()}
    held = [r for r in rows if r[0] % 4 == 2]
    assert sum(got[r[0]] == r[3] for r in held) >= 0.98 * len(held)
    odd = {r["doc_id"]: r for r in with_language(documents(spark, [*ODD, "12 !?"]), profiles).collect()}
    assert all(odd[i]["lang_pred"] == "und" for i in (0, 1, 2, len(ODD)))
    assert all(0 <= r["score"] <= 1 for r in odd.values())


def test_nothing_to_learn_languages_from(spark):
    empty = spark.createDataFrame([], SCHEMA)
    profiles = fit_languages(empty, F.lit(True))
    assert with_language(documents(spark, ["text"]), profiles).first()["lang_pred"] == "und"


def test_quality_on_held_out_texts(spark):
    clean = [" ".join(words(i, 80)) for i in range(160)]
    poor = [" ".join(w.upper() + "$$$" for w in words(i, 80)) for i in range(160)]
    docs = documents(spark, clean + poor)
    labels = spark.createDataFrame([(i, int(i < 160)) for i in range(320)], "doc_id long, quality int")
    network = fit_quality(docs, labels, F.col("doc_id") % 4 != 2)
    got = {r["doc_id"]: r["score"] for r in with_quality_score(docs, network).collect()}
    assert all((got[i] >= 0.5) == (i < 160) for i in range(320) if i % 4 == 2)
    odd = with_quality_score(documents(spark, ODD), network).collect()
    assert all(0 <= r["score"] <= 1 for r in odd)


def test_a_late_part_of_a_long_text_counts():
    clean, poor = b"plain words in a row " * 20, b"$$$ %%% ### &&& " * 20
    network = train([clean, poor, poor + clean] * 20, [1, 0, 0] * 20, steps=200)
    first, late = network.scores([clean * 50, clean * 50 + poor])
    assert first > 0.5 > late


@pytest.mark.parametrize("operator", [apply_quality_rules, find_personal_data])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
