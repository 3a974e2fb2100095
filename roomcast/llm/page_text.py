"""The main text of web pages by wrapper induction.

Pages of one host share a template. Aligning the DOM trees of two of them shows
which nodes stay constant, and so belong to the template, and which slots vary.
The part of the tree that holds the varying text is the host's content region.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.llm.storage import stored

# Outside quotes no tag goes past the next "<", so tags that are never closed cost no more than their length.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^<>]*+>|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']|\"[^\"]*+\"|'[^']*+')*+)>",
                   re.DOTALL)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title noscript iframe".split())
INLINE = set("a abbr b bdi bdo big cite code em font i img ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr del".split())
# Elements that never hold main text, and words in a class, id or role that say so.
ASIDE = set("head nav footer aside form script style noscript iframe template svg button select textarea "
            "dialog menu".split())
ASIDE_NAMES = set("ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment "
                  "comments consent cookie cookies disqus footer form menu modal nav navbar navigation "
                  "newsletter notice notices popup promo promoted related replies reply share sharing "
                  "sidebar social sponsor sponsored subscribe".split())
# Elements that hold a page or its main text, whatever their names say.
CONTENT = {"html", "body", "main", "article"}
# Named asides that stay out however long they are, unless the name only describes a state, as in "has-comments".
FIRM_NAMES = set("ad ads advert advertisement adverts advertising comment comments disqus form replies reply".split())
STATES = set("closed enabled has no open with without".split())
# Elements below this depth lie flat in their ancestor; real pages do not get there.
MAX_DEPTH = 200
# An opening tag of the key closes an open element of the value.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = set("article aside body div footer form header html main nav ol section table td ul".split())
LEAVES = set("p h1 h2 h3 h4 h5 h6 li pre blockquote dt dd td th tr figcaption".split())


@dataclass
class Node:
    """An element; ``parts`` holds its texts and children in page order."""

    tag: str
    label: str
    aside: bool = False
    firm: bool = False
    parts: list = field(default_factory=list)


def parse(page: str) -> Node:
    """A DOM tree of an HTML page, lenient towards tags left open or closed twice."""
    root = Node("", "")
    stack, at = [root], 0
    flat: Counter[str] = Counter()
    while match := TOKEN.search(page, at):
        if match.start() > at:
            stack[-1].parts.append(page[at:match.start()])
        at = match.end()
        closing, tag, attributes = match.group(1), (match.group(2) or "").lower(), match.group(3)
        if not tag:
            continue
        if closing and flat[tag]:
            flat[tag] -= 1
            continue
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
                if stack[depth].tag in SCOPES and tag not in SCOPES:
                    break
            continue
        closes = CLOSES.get(tag) or ({"p"} if tag not in INLINE and tag not in VOID | RAW else set())
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in closes:
                del stack[depth:]
                break
            if stack[depth].tag in SCOPES:
                break
        names = re.findall(r"[a-z]+", " ".join("".join(m) for m in NAMES.findall(attributes)).lower())
        inside = any(n.tag in ("article", "main") for n in stack)
        aside = tag in ASIDE or tag not in CONTENT and (not ASIDE_NAMES.isdisjoint(names) or (
            not inside and (tag == "header" or "header" in names)))
        firm = not FIRM_NAMES.isdisjoint(names) and STATES.isdisjoint(names)
        node = Node(tag, ".".join([tag, *names]), aside, firm)
        stack[-1].parts.append(node)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif tag in VOID or attributes.endswith("/"):
            continue
        elif len(stack) < MAX_DEPTH or aside and not any(n.aside for n in stack):
            stack.append(node)
        else:
            flat[tag] += 1
    stack[-1].parts.append(page[at:])
    _keep_wrappers(root)
    return root


def _keep_wrappers(root: Node) -> None:
    """Take back elements set aside by name that hold most of the page's text, but no comments, adverts or forms.

    Where a page has an article or main element, they must hold it too.
    """
    named: list[tuple[Node, int, bool]] = []

    def measure(node: Node) -> tuple[int, bool]:
        size, content = 0, node.tag in ("article", "main")
        for part in node.parts:
            if isinstance(part, str):
                size += len(part.strip())
            elif part.tag not in ASIDE:
                inner, holds = measure(part)
                size, content = size + inner, content or holds
        if node.aside:
            named.append((node, size, content))
        return size, content

    total, marked = measure(root)
    for node, size, content in named:
        if 2 * size > total and content == marked and not node.firm:
            node.aside = False


def blocks(node: Node) -> list[str]:
    """The texts of all blocks below a node, without what stands aside."""
    out, line = [], []

    def finish() -> None:
        if text := " ".join(html.unescape("".join(line)).split()):
            out.append(text)
        line.clear()

    waiting = [iter(node.parts)]
    ends = [True]
    while waiting:
        part = next(waiting[-1], None)
        if part is None:
            waiting.pop()
            if ends.pop():
                finish()
        elif isinstance(part, str):
            line.append(part)
        elif part.tag == "br":
            line.append(" ")
        elif not part.aside:
            block = part.tag not in INLINE
            if block:
                finish()
            waiting.append(iter(part.parts))
            ends.append(block)
    return out


def skeleton(node: Node) -> list:
    """``[label, hash of the text, length, children]`` of the elements that can hold main text.

    Neighbours with the same label become one node, for they repeat as often as
    the content needs. Blocks of text have no children.
    """
    if node.tag in LEAVES:
        text = "\n".join(blocks(node))
        return [node.label, xxhash.xxh32_intdigest(text), len(text), []]
    own = " ".join("".join(p if isinstance(p, str) else "\n".join(blocks(p)) for p in node.parts
                           if isinstance(p, str) or p.tag in INLINE and not p.aside).split())
    children: list[list] = []
    for part in node.parts:
        if isinstance(part, str) or part.aside or part.tag in INLINE | VOID:
            continue
        child = skeleton(part)
        if children and children[-1][0] == child[0]:
            last = children[-1]
            last[1] = xxhash.xxh32_intdigest(f"{last[1]} {child[1]}")
            last[2] += child[2]
            last[3] += [c for c in child[3] if c[0] not in {x[0] for x in last[3]}]
        else:
            children.append(child)
    return [node.label, xxhash.xxh32_intdigest(own), len(own), children]


def matched(a: list, b: list) -> tuple[int, list[tuple[list, list]]]:
    """Simple tree matching: the most node pairs in order, and these pairs."""
    if a[0] != b[0]:
        return 0, []
    table = [[(0, None)] * (len(b[3]) + 1) for _ in range(len(a[3]) + 1)]
    for i, x in enumerate(a[3], 1):
        for j, y in enumerate(b[3], 1):
            size, pairs = matched(x, y)
            table[i][j] = max((table[i - 1][j][0], None), (table[i][j - 1][0], None),
                              (table[i - 1][j - 1][0] + size, pairs), key=lambda cell: cell[0])
    total, pairs = table[-1][-1][0] + 1, [(a, b)]
    i, j = len(a[3]), len(b[3])
    while i and j:
        if table[i][j][0] == table[i - 1][j][0]:
            i -= 1
        elif table[i][j][0] == table[i][j - 1][0]:
            j -= 1
        else:
            pairs += table[i][j][1]
            i, j = i - 1, j - 1
    return total, pairs


def content_region(page: list, other: list | None) -> tuple[str, int]:
    """The path of the deepest element that holds all varying text, and the length of that text."""
    constant = {id(a) for a, b in (matched(page, other)[1] if other else []) if a[1:3] == b[1:3]}

    def varying(node: list) -> int:
        return (0 if id(node) in constant else node[2]) + sum(map(varying, node[3]))

    path, total = page[0], varying(page)
    while inner := [c for c in page[3] if c[3] and total and varying(c) == total]:
        page = inner[0]
        path += "/" + page[0]
    return path, total


def text_at(root: Node, path: str) -> list[str] | None:
    """The blocks of all elements at ``path``; none if the page has no such element."""
    found = [root]
    for label in path.split("/")[1:]:
        found = [p for n in found for p in n.parts if isinstance(p, Node) and p.label == label and not p.aside]
    return [text for node in found for text in blocks(node)] if found else None


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages(page_id, url, html, ...)``.

    Each page is aligned with one of two example pages of its host; the region
    that holds most varying text over all pages of the host is its wrapper. All
    blocks in it are kept, one per line, but for menus, adverts, forms, comments
    and the like. A page whose varying text is not all in that region, or that is
    alone on its host, uses its own.

    Null and empty pages give an empty text. Pages without a URL share a host.
    Only the examples' outlines, two per host, meet the pages of a host.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    source = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    key = F.struct(F.xxhash64("page_id", "url"), "page_id")
    examples = source.select("host", "page_id", key.alias("k")).groupBy("host").agg(
        F.min("k").alias("a"), F.max("k").alias("b")).select(
        "host", F.explode(F.array_distinct(F.array("a.page_id", "b.page_id"))).alias("page_id"))

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = [json.dumps(skeleton(parse(p))) for p in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(trees, pa.string())],
                                             ["host", "page_id", "tree"])

    chosen = source.select("host", "page_id", "html").join(stored(examples, "examples"), ["host", "page_id"])
    kind = source.schema["page_id"].dataType.simpleString()
    trees = chosen.mapInArrow(outline, f"host string, page_id {kind}, tree string")
    trees = stored(trees.groupBy("host").agg(F.min_by("tree", "page_id").alias("first"),
                                             F.max_by("tree", "page_id").alias("last"),
                                             F.min("page_id").alias("first_id")), "outlines")

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for page, other in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                found.append(content_region(skeleton(parse(page)), json.loads(other) if other else None))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.int64())], ["host", "region", "size"])

    other = F.when(F.col("page_id") == F.col("first_id"), F.when(F.col("first") != F.col("last"), F.col("last"))
                   ).otherwise(F.col("first"))
    compared = source.join(trees, "host", "left").withColumn("other", other)
    votes = compared.where("first is not null").select("host", "html", "other").mapInArrow(
        vote, "host string, region string, size long")
    regions = stored(votes.groupBy("host", "region").agg(F.sum("size").alias("size")).groupBy("host").agg(
        F.max_by("region", F.struct("size", "region")).alias("region")), "regions")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, region in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                root = parse(page["html"])
                tree = skeleton(root)
                own, size = content_region(tree, json.loads(page["other"]) if page["other"] else None)
                if size and not f"{own}/".startswith(f"{region}/"):
                    region = own
                found = text_at(root, region) if region else None
                if found is None:
                    found = text_at(root, content_region(tree, None)[0]) or []
                texts.append("\n".join(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    page = F.struct("html", "other").alias("page")
    return compared.join(regions, "host", "left").select("page_id", "url", page, "region").mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars long")
