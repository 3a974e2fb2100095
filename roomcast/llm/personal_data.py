"""Personal data in texts: fixed patterns, and terms that give away what they protect.

The patterns find e-mail addresses, IP addresses, payment cards and phone
numbers. Then the corpus tells which ordinary terms reveal them: a term that
keeps company with one address, and with little else, identifies its owner
even after the address is gone. How much it reveals is the pointwise mutual
information of the two, set against the information of the entity itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomcast.llm.storage import stored

LOCAL = "[A-Za-z0-9._%+-]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# Kinds in the order of the output: a cheap test for texts that can match, and
# the pattern. Possessive groups keep long runs linear. An e-mail match starts
# where its run of characters does, or where the match before it ended.
PATTERNS = {
    "email": ("@", rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": (r"[0-9](?:[\x20-]?[0-9]){15}", r"[0-9](?:[\x20-]?[0-9]){15,}+"),
    "phone": (r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
}
SPAN = "array<struct<start:int,end:int,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """The check sum of payment cards: every second digit from the right counts double."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    doubled = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).otherwise(
        F.floor(d * 2 / 10).cast("int") + d * 2 % 10))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$"),
    "card": lambda v: F.length(_digits(v)).between(16, 19) & _passes_luhn(_digits(v)),
    "phone": lambda v: F.length(_digits(v)).between(8, 15),
}


def located(text: Column, pattern: Column) -> Column:
    """All matches of ``pattern`` with their places in characters, the end exclusive.

    The lengths of the matches and of the pieces between them add up to the places.
    """
    lengths = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)),
                         lambda gap, match: F.struct(F.char_length(gap).alias("gap"), match.alias("match")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(done: Column, x: Column) -> Column:
        begin = done["at"] + x["gap"]
        end = begin + F.char_length(x["match"])
        span = F.struct(begin.alias("start"), end.alias("end"), x["match"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    return F.aggregate(F.filter(lengths, lambda x: x["match"].isNotNull()), start, step,
                       lambda done: done["spans"])


def _base_spans(text: Column, kind: str) -> Column:
    hint, pattern = PATTERNS[kind]
    possible = text.contains(hint) if kind == "email" else text.rlike(hint)
    return F.when(possible, F.filter(located(text, F.lit(pattern)), lambda s: VALID[kind](s["value"]))
                  ).otherwise(F.array().cast(SPAN))


def _free_words(text: Column) -> Column:
    """The distinct words of three letters or more, in lower case, that stand between white space."""
    return F.array_distinct(F.regexp_extract_all(
        F.lower(text), F.lit(r"(?<!\S)\p{L}{3,}(?=[.,;:!?]?(?!\S))"), F.lit(0)))


def _alike(rows: DataFrame, name: str) -> DataFrame:
    """``text_key, <name>`` with ``<name>_texts``, how many texts hold it, and ``<name>_set``, the same for equal sets of texts."""
    sets = rows.groupBy(name).agg(F.count("*").alias(f"{name}_texts"),
                                  F.bit_xor(F.xxhash64("text_key")).alias(f"{name}_set"))
    return sets.withColumn(f"{name}_set", F.xxhash64(f"{name}_set", f"{name}_texts"))


def revealing_terms(docs: DataFrame, held: DataFrame, threshold: float, prior: float, min_texts: int
                    ) -> DataFrame:
    """``text_key, term`` for the terms of a text that give away an entity of the same text.

    ``held(text_key, entities, words)`` has one row for each different text
    with an entity. With ``p`` the share of documents that hold the entity, a
    term's mutual information with it is the logarithm of ``p(entity | term) / p``,
    and the entity's own information is that of ``1 / p``. The conditional share
    counts ``prior`` more documents with the term in which the entity is as rare as
    everywhere. So few meetings say less than many. A pair has to meet in
    ``min_texts`` different texts: a word and an entity that both occur once would
    always seem to belong together.

    Entities found in the same texts are judged once, and so are terms. That
    keeps long texts full of addresses and rare words from pairing all of them.
    """
    total = docs.count()
    counts = docs.select(F.explode(F.array_distinct(F.regexp_extract_all(
        F.lower("text"), F.lit(r"\p{L}{3,}"), F.lit(0)))).alias("term")).groupBy("term").agg(
        F.count("*").alias("all_texts"))
    words = held.select("text_key", F.explode("words").alias("term"))
    entities = held.select("text_key", F.explode("entities").alias("entity"))

    # Copies of a text with an entity count once, so they leave the total as well.
    copies = held.where("copies > 1").select(F.explode("words").alias("term"), "copies").groupBy("term").agg(
        F.sum(F.col("copies") - 1).alias("repeated"))
    seen = F.col("all_texts") - F.coalesce("repeated", F.lit(0)) + prior
    # No entity is rarer than one document, which bounds what a term has to reach.
    least = max(total, 1) ** (threshold - 1)
    terms = stored(_alike(words, "term").join(counts, "term").join(copies, "term", "left").withColumn(
        "seen", seen).where(
        (F.col("term_texts") >= min_texts) & (F.col("term_texts") + prior >= least * F.col("seen"))).select(
        "term", F.xxhash64("term_set", "seen").alias("term_set"), "seen"), "rare-terms")
    of_text = stored(words.join(terms, "term"), "terms-of-texts")
    entity_sets = entities.join(_alike(entities, "entity").where(F.col("entity_texts") >= min_texts), "entity").select(
        "text_key", "entity_set", "entity_texts").distinct()
    met = stored(entity_sets.join(of_text.select("text_key", "term_set", "seen").distinct(), "text_key"), "company")

    share = F.col("entity_texts") / F.lit(max(total, 1))
    given = (F.col("both") + prior * share) / F.col("seen")
    revealing = met.groupBy("entity_set", "entity_texts", "term_set", "seen").agg(F.count("*").alias("both")).where(
        (F.col("both") >= min_texts) & (given > share) & (F.log2(given / share) >= -threshold * F.log2(share)))
    told = met.join(revealing.select("entity_set", "term_set"), ["entity_set", "term_set"], "left_semi")
    return of_text.join(told.select("text_key", "term_set").distinct(), ["text_key", "term_set"]).select(
        "text_key", "term")


def find_personal_data(docs: DataFrame, threshold: float = 0.8, prior: float = 1.0, min_texts: int = 2
                       ) -> DataFrame:
    """Spans of personal data in every row of ``docs(doc_id, text, ...)``.

    Returns ``doc_id``, one array of spans for each of ``email``, ``ip``,
    ``card`` and ``phone``, and ``term``: the places of terms that reveal an
    entity of the same text. A term reveals it if the two share at least
    ``threshold`` of the entity's information, judged from all documents; see
    :func:`revealing_terms` for ``prior`` and ``min_texts``. Above a threshold of
    1 there are no such terms. Spans have ``start``, ``end`` (exclusive, in characters) and ``value``.

    Whole texts are searched. Null and empty texts have no spans. Rows are
    judged by their text alone, so repeated ids do not matter. Further columns
    are ignored. An empty table gives an empty result.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spans = texts.select("doc_id", "text", *[_base_spans(F.col("text"), k).alias(k) for k in PATTERNS])
    entities = F.array_distinct(F.transform(F.concat(*PATTERNS), lambda s: F.lower(s["value"])))
    base = stored(spans.withColumn("entities", entities).select(
        "doc_id", *PATTERNS, "entities", *[F.when(F.size("entities") > 0, c).alias(name) for name, c in (
            ("text_key", F.xxhash64("text")), ("text", F.col("text")))]), "patterns")

    copies = base.where("text_key is not null").groupBy("text_key").agg(
        F.count("*").alias("copies"), F.first(F.struct("entities", "text")).alias("one"))
    held = stored(copies.select("text_key", "copies", "one.*").withColumn("words", _free_words(F.col("text"))), "held")
    marked = revealing_terms(texts, held, threshold, prior, min_texts).groupBy("text_key").agg(
        F.array_join(F.sort_array(F.collect_list("term")), "|").alias("terms"))
    word = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.col("terms"), F.lit(r")(?!\p{L})"))
    places = stored(held.select("text_key", "text").join(marked, "text_key").select(
        "text_key", located(F.col("text"), word).alias("term")), "terms")
    return base.select("doc_id", *PATTERNS, "text_key").join(places, "text_key", "left").select(
        "doc_id", *PATTERNS, F.coalesce("term", F.array().cast(SPAN)).alias("term"))


def sanitised(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with entities generalised to their kind and revealing terms removed.

    ``found`` is the result of :func:`find_personal_data`. Where spans overlap,
    the one that starts first is replaced, and the longest of these.
    """
    kinds = [*PATTERNS, "term"]

    def labelled(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(
            s["start"].alias("start"), (-s["end"]).alias("end"), F.lit(kind).alias("kind")))

    spans = F.sort_array(F.concat(*map(labelled, kinds)))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done: Column, s: Column) -> Column:
        label = F.when(s["kind"] == "term", "").otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
        text = F.concat(done["text"], F.substring("text", done["at"] + 1, s["start"] - done["at"]), label)
        return F.when(s["start"] < done["at"], done).otherwise(
            F.struct((-s["end"]).alias("at"), text.alias("text")))

    rest = F.aggregate(spans, start, step)
    joined = docs.select("doc_id", "text").join(found, "doc_id").withColumn("done", rest)
    return joined.select("doc_id", F.concat("done.text", F.substring(
        "text", F.col("done.at") + 1, F.char_length("text"))).alias("text"))


def span_digests(found: DataFrame) -> DataFrame:
    """Counts, a digest of the pattern spans and all spans as ``kind:start:end`` text."""
    def listed(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    base = [listed(kind) for kind in PATTERNS]
    return found.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS],
        F.sha2(F.array_join(reduce(F.concat, base), ","), 256).alias("base_sha256"),
        F.array_join(F.concat(*base, listed("term")), ",").alias("spans"))
