"""Main text of web pages, from templates deduced per host.

Tokens of same-host pages that share an occurrence vector form a class: how often
each page holds them is the same for all. Classes nest by the elements' paths into
the host's template, whose slots hold what differs between pages. One of them
holds the article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sizing import bounded_broadcast
from .tables import checkpointed, read_table

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>"
    r"|<[!?/a-z][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

#: Elements whose content is no text of the page, and where each ends. One that is never closed hides nothing;
#: controls end at the next control or block as well.
HIDDEN = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in ("noscript", "template", "svg", "iframe")} | {
    name: re.compile(rf"</{name}\s*>|(?=<(?:{name}|article|main|section|div|p|h[1-6]|ul|ol|table|form|footer)\b)", re.IGNORECASE)
    for name in ("select", "button")
}
#: Containers nested deeper than this count as part of the one around them.
DEEPEST = 100

#: Elements that nest into a page's structure. Other blocks only end a line of text.
CONTAINERS = frozenset("body main article section div nav header footer aside form menu dialog ul ol dl table figure details".split())
#: Elements inside a line of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code del em font i img ins kbd label mark q s small span strike strong sub sup time tt u var wbr".split())
#: Elements and words in class, id or role that mark what is not the article.
AROUND = frozenset("nav header footer aside form menu dialog".split())
AROUND_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
    "disqus footer form header login masthead menu modal nav navbar navigation newsletter notice notices pager pagination "
    "popup promo related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words of what readers wrote, which may be longer than the article.
READER_WORDS = frozenset("comment comments disqus replies".split())
CENTRES = frozenset(("main", "article"))
#: Parts of a page's text above which a container is taken for the page itself: for words within a name, and for plain or reader words.
MOST, NEARLY_ALL = 0.5, 0.9

STATS = "host string, path string, text string, pages long, vector long, chars long, seen_a long, seen_b long, seen_c long"


class Block(NamedTuple):
    """A line of text, the path of containers around it, and whether they mark it as not the article."""

    path: str
    around: bool
    text: str


def parse(page: str) -> tuple[list[Block], dict[str, int]]:
    """Text blocks of a page in order, and how often each container path occurs."""
    lines: list[tuple[int, str, str]] = []
    seen: dict[str, int] = {}
    # Open containers: name, path, number, inside the article.
    stack = [("", "", 0, False)]
    # All containers: the one around, characters, and the part of the page's text up to which it is not the article.
    outer, chars, limits = [0], [0], [0.0]
    pieces: list[str] = []

    def finish() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            lines.append((stack[-1][2], stack[-1][1], text))
            chars[stack[-1][2]] += len(text)

    at = 0
    opened: dict[str, int] = {}
    unclosed: set[str] = set()
    while m := MARKUP.search(page, at):
        pieces.append(page[at : m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        if name in HIDDEN:
            finish()
            if not m["end"] and not m["attributes"].endswith("/") and name not in unclosed:
                end = HIDDEN[name].search(page, at)
                if end:
                    at = end.end()
                else:
                    unclosed.add(name)
        elif name in INLINE:
            if name == "br":
                pieces.append(" ")
        elif name in CONTAINERS:
            finish()
            if m["end"]:
                while opened.get(name):
                    last = stack.pop()[0]
                    opened[last] -= 1
                    if last == name:
                        break
            elif not m["attributes"].endswith("/"):
                opened[name] = opened.get(name, 0) + 1
                if len(stack) > DEEPEST:
                    stack.append((name, *stack[-1][1:]))
                    continue
                words = " ".join(a or b or c for a, b, c in NAMED.findall(m["attributes"])).lower().split()
                _, path, number, centre = stack[-1]
                marks = {part for word in words for part in re.split(r"[-_]", word)}
                # The article's own header holds its headline.
                if name in AROUND - {"form"} - ({"header"} if centre else set()):
                    limit = 1.0
                elif name in CENTRES or name == "body" or name != "form" and marks.isdisjoint(AROUND_WORDS):
                    limit = 0.0
                else:
                    # "sidebar" is one, "has-sidebar" often a page with one.
                    limit = MOST if marks.isdisjoint(READER_WORDS) and AROUND_WORDS.isdisjoint(words) else NEARLY_ALL
                outer.append(number)
                chars.append(0)
                limits.append(limit)
                path = f"{path}/{'.'.join([name, *words[:2]])}"
                seen[path] = seen.get(path, 0) + 1
                stack.append((name, path, len(outer) - 1, centre or name in CENTRES or "main" in marks))
        elif name or m["raw"]:
            finish()
    pieces.append(page[at:])
    finish()
    for number in range(len(outer) - 1, 0, -1):
        chars[outer[number]] += chars[number]
    around = [False]
    for number in range(1, len(outer)):
        around.append(around[outer[number]] or 0 < chars[number] <= limits[number] * chars[0])
    return [Block(path, around[number], text) for number, path, text in lines], seen


def _slot_sizes(blocks: list[Block]) -> dict[str, int]:
    """Characters of possible article text under each path."""
    sizes: dict[str, int] = {}
    for block in blocks:
        if not block.around:
            path = block.path
            while path:
                sizes[path] = sizes.get(path, 0) + len(block.text)
                path = path.rpartition("/")[0]
            sizes[""] = sizes.get("", 0) + len(block.text)
    return sizes


def rank(path: str, chars: int, all_chars: int) -> tuple[bool, float]:
    """How well a container fits as the article's slot: named so first, else the smallest that holds most text."""
    last = path.rpartition("/")[2].partition(".")[0]
    share = chars / max(1, all_chars)
    return last in CENTRES, (path.count("/") if share >= 0.6 else share - 1)


def _token_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums: dict[tuple[str, str, str | None], list[int]] = {}
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            source = page.as_py() or ""
            blocks, seen = parse(source)
            sizes = _slot_sizes(blocks)
            key = xxhash.xxh32_intdigest(source)
            content = xxhash.xxh32_intdigest("\n".join(b.text for b in blocks))
            marks = [1 << content // 63**i % 63 for i in range(3)]
            counts = {(path, None): n for path, n in seen.items()} | {("", None): 1}
            for block in blocks:
                if not block.around and not CENTRES & {step.partition(".")[0] for step in block.path.split("/")}:
                    counts[block.path, block.text] = counts.get((block.path, block.text), 0) + 1
            for (path, text), n in counts.items():
                total = sums.setdefault((host, path, text), [0] * 6)
                total[0] += 1
                total[1] += xxhash.xxh32_intdigest(f"{key}:{n}")
                total[2] += 0 if text else sizes.get(path, 0)
                for i, mark in enumerate(marks, 3):
                    total[i] |= mark
        columns = [[k[i] for k in sums] for i in range(3)] + [[v[i] for v in sums.values()] for i in range(6)]
        kinds = [pa.string()] * 3 + [pa.int64()] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [c.split()[0] for c in STATS.split(", ")])


def host_templates(pages: DataFrame, support: float = 0.05, fewest_pages: int = 5) -> DataFrame:
    """Template of each host: its containers with the text they hold, and its constant texts.

    ``pages`` has ``host`` and ``html``. A class is valid when two or more tokens
    share its occurrence vector and at least ``support`` of the host's pages hold
    them, which also bounds a template's size. A text is constant when its class
    holds a container too, on pages with ``fewest_pages`` different contents or
    more; copies of one page say nothing about what is constant. Contents are
    counted by their marks in three bit sets, which never count too many.
    """
    tokens = pages.select("host", "html").mapInArrow(_token_stats, STATS).groupBy("host", "path", "text")
    contents = F.greatest(*(F.bit_count(F.bit_or(c)) for c in ("seen_a", "seen_b", "seen_c")))
    tokens = tokens.agg(*(F.sum(c).alias(c) for c in ("pages", "vector", "chars")), contents.alias("contents"))
    same = Window.partitionBy("host", "pages", "vector")
    classed = tokens.withColumns({"members": F.count(F.lit(1)).over(same), "containers": F.count(F.when(F.col("text").isNull(), 1)).over(same)})
    root = tokens.where("path = '' AND text IS NULL").select("host", F.col("pages").alias("host_pages"), F.col("chars").alias("host_chars"))
    valid = classed.join(root, "host").where((F.col("members") > 1) & (F.col("pages") >= support * F.col("host_pages")))
    slot = F.when(F.col("text").isNull(), F.struct("path", "chars"))
    constant = F.when((F.col("containers") > 0) & (F.col("contents") >= fewest_pages), F.struct("path", "text"))
    return valid.groupBy("host").agg(
        F.first("host_chars").alias("host_chars"),
        F.collect_list(slot).alias("slots"),
        F.collect_list(F.when(F.col("text").isNotNull(), constant)).alias("constants"),
    )


def main_blocks(page: str, slots: dict[str, int], constants: set[tuple[str, str]], all_chars: int) -> list[str]:
    """Lines of the page's article slot; a page without any of the template's slots is a template of its own."""
    blocks, _ = parse(page)
    sizes = _slot_sizes(blocks)
    known = [path for path in sizes if path in slots]
    if not any(known):
        slots, all_chars, known = sizes, sizes.get("", 0), list(sizes)
    if not known:
        return []
    best = max(known, key=lambda path: (*rank(path, slots[path], all_chars), path))
    inside = [b for b in blocks if not b.around and f"{b.path}/".startswith(f"{best}/")]
    # A constant text is a heading of the article, not a part of the template, where varying text of its own container follows.
    kept, varying = [], set()
    for block in reversed(inside):
        if (block.path, block.text) not in constants:
            varying.add(block.path)
        elif block.path not in varying:
            continue
        kept.append(block.text)
    return kept[::-1]


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        templates: dict[str, tuple] = {}
        texts = []
        for row, host in enumerate(batch.column(2).to_pylist()):
            if host not in templates:
                slots, constants, chars = (batch.column(i)[row].as_py() for i in (4, 5, 6))
                pairs = {(c["path"], c["text"]) for c in constants or []}
                templates[host] = ({s["path"]: s["chars"] for s in slots or []}, pairs, chars or 0)
            texts.append("\n".join(main_blocks(batch.column(3)[row].as_py() or "", *templates[host])))
        lengths = pa.array([len(t) for t in texts], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), lengths], ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of every page, without what surrounds it.

    Reads ``page_id``, ``url`` and ``html``. Returns one row per input row: page_id,
    url, text and n_chars, its length in code points. Character references are
    decoded, white space within a block is one blank, and blocks are lines. A null
    or empty page, or one without an article, has an empty text. Pages without a
    host in their url share one template.
    """
    host = F.regexp_extract(F.lower(F.coalesce(F.col("url").cast("string"), F.lit(""))), "^[a-z][a-z0-9+.-]*://([^/?#]*)", 1)
    rows = pages.select("page_id", F.col("url").cast("string"), host.alias("host"), F.col("html").cast("string"))
    templates = checkpointed(host_templates(rows))
    joined = rows.join(bounded_broadcast(templates, 10_000), "host", "left")
    columns = joined.select("page_id", "url", "host", "html", "slots", "constants", "host_chars")
    kind = pages.schema["page_id"].dataType.simpleString()
    return columns.mapInArrow(_extract, f"page_id {kind}, url string, text string, n_chars long")


def article_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract_main_text(read_table(spark, base_dir, "pages"))
