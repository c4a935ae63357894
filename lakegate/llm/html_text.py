"""The main text of a web page as its best-scoring stretch.

A page is read as a row of words and tags.  Every word scores 1, every tag
costs something, and the stretch with the highest total is the main text; one
pass finds it.  What a tag costs is learned from pages whose authors marked
the main text (``<article>`` or ``<main>``): tags seen only inside it cost
nothing, tags seen outside cost a word.

Before that, side matters are taken out: elements such as ``<nav>``, and those
whose class or id names one, such as comments or a sidebar, however long they
are.  Names can mislead, as when a whole page stands in a ``content-sidebar-wrap``;
if the article would go with them, elements around it are read.  On a page with
marks only what these hold is read, unless its main heading stands elsewhere.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.llm.stored import corpus

#: At most this many marked pages teach the tag costs.
LABELLED_PAGES = 2000
#: What a tag outside the main text costs, in words.
OUTSIDE_COST = 1.0
#: A block of at least this many words is taken for a sentence of an article.
SENTENCE = 8

#: Elements whose content is rarely main text.  Those of ``LOOSE`` may also
#: hold a whole page or an article's title.
APART = set("nav header footer aside form script style template noscript iframe svg object "
            "canvas select button textarea dialog menu audio video math".split())
LOOSE = {"form", "header"}
#: Words in a class or id that say the same of any element.
APART_WORDS = set("ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo "
                  "promotion nav navbar navigation menu breadcrumb breadcrumbs header masthead footer "
                  "sidebar aside widget related recommended share sharing social comment comments "
                  "respond replies disqus cookie cookies consent gdpr notice popup modal overlay "
                  "newsletter subscribe subscription login signup search pagination pager copyright "
                  "disclaimer toolbar skip".split())
#: An ``article`` so named is what a reader wrote.
READER_WORDS = {"comment", "comments", "reply", "replies", "respond", "response"}
#: Elements whose class or id says nothing about their content.
WHOLE = {"html", "body", "main"}
#: Elements that mark a page's main text.
MARKS = {"article", "main"}
#: Elements that a browser sets on lines of their own.
BLOCKS = set("address article blockquote body center dd details div dl dt fieldset figcaption figure "
             "footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table "
             "tbody td tfoot th thead tr ul".split())
#: Tags that prose uses; they start out as if seen often inside main text.
PROSE = set("p h1 h2 h3 h4 h5 h6 b strong i em u s q br wbr span a abbr cite code kbd samp var mark small "
            "sub sup time img picture figure figcaption blockquote pre ul ol li dl dt dd hr table thead "
            "tbody tr td th".split())
#: Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CELLS = ("table", "caption", "td", "th")
TABLE_PARTS = {"caption", "thead", "tbody", "tfoot", "tr", "td", "th"}
#: Elements whose end tag may be left out: they end before the first of these
#: siblings that does not stand in one of these parents of its own.
UNCLOSED = {"p": ((), ()), "li": (("li",), ("ul", "ol", "menu")), "option": (("option",), ("select",)),
            **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
            **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))), "tr": (("tr",), ("table",)),
            **dict.fromkeys(("thead", "tbody", "tfoot"), (("thead", "tbody", "tfoot"), ("table",)))}
#: Elements that the end tag of a ``b``, ``span`` or the like does not end.
HOLDING = BLOCKS | APART | TABLE_PARTS

#: Characters of scripts that set no spaces; two of them count as a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")

#: A tag without its end is text up to the next one, so no character is looked
#: at from more than a few tags.
ATTRIBUTES = r"(?:\"[^\"]*\"|'[^']*'|[^\"'<>])*+"
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style|textarea|title)\b{ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<name>[a-z][^\s/<>]*)(?P<more>{ATTRIBUTES})>"
    r"|<[!?/][^<>]*>", re.S | re.I)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

Costs = dict[str, float]
#: How surely an element is a side matter: a part of a name says so (or a tag
#: of ``LOOSE``), a whole class, id or role does, or the element is defined so.
MAYBE, LIKELY, SURELY = 1, 2, 3


def apartness(name: str, attributes: str) -> int:
    if name in WHOLE:
        return 0
    found = MAYBE if name in LOOSE else SURELY if name in APART else 0
    if not attributes or found == SURELY:
        return found
    if name != "article" and re.search(r"(?<![\w-])hidden(?![\w-])", re.sub(r"\"[^\"]*\"|'[^']*'", "", attributes)):
        return SURELY
    for given in re.split(r"[\s\"']+", " ".join(NAMED.findall(attributes)).lower()):
        words = set(re.findall("[a-z]+", given))
        if name == "article":
            words &= READER_WORDS
        if words & APART_WORDS:
            found = max(found, LIKELY if words <= APART_WORDS else MAYBE)
    return found


def n_words(text: str) -> float:
    return len(text.split()) + (0 if text.isascii() else len(UNSPACED.findall(text)) / 2)


def element_ends(tags: list[re.Match]) -> dict[int, tuple[int, bool]]:
    """For each start tag, by its place in ``tags``: the tag at which its element
    ends, and whether that tag belongs to it.

    Where HTML lets an end tag be left out, the element ends as in a browser: a
    ``p`` at the next block, a list item or table cell at the next one, and each
    at the end of what it stands in.  Any other element without an end tag is
    its start tag alone, as nothing says how far it was meant to reach.
    """
    ends: dict[int, tuple[int, bool]] = {}
    stack: list[tuple[str, int]] = []
    depths: defaultdict[str, list[int]] = defaultdict(list)  # where a name is open; under "", where any block is

    def innermost(names: Iterable[str]) -> int:
        return max((depths[n][-1] for n in names if depths[n]), default=-1)

    def close(depth: int, k: int, own: bool = False) -> None:
        while len(stack) > depth:
            name, start = stack.pop()
            for n in (name, "") if name in HOLDING else (name,):
                depths[n].pop()
            if own and len(stack) == depth:
                ends[start] = k, True
            else:
                ends[start] = (k, False) if name in UNCLOSED else (start, True)

    for k, m in enumerate(tags):
        tag = (m["name"] or "").lower()
        name = "h1" if tag in HEADINGS else tag  # any heading's end tag ends a heading
        if m["end"]:
            walls = (() if name == "table" else ("table",) if name in TABLE_PARTS
                     else CELLS if name in HOLDING else ("",))
            if innermost([name]) > innermost(walls):
                close(depths[name][-1], k, own=True)
        elif name:
            siblings, parents = UNCLOSED.get(name, ((), ()))
            if innermost(siblings) > innermost(parents):
                close(innermost(siblings), k)
            if name in BLOCKS and depths["p"] and depths["p"][-1] == depths[""][-1]:
                close(depths["p"][-1], k)
            if tag in VOID or m["more"].endswith("/"):
                ends[k] = k, True
                continue
            for n in (name, "") if name in HOLDING else (name,):
                depths[n].append(len(stack))
            stack.append((name, k))
    close(0, len(tags))
    return ends


def outermost(starts: Iterable[int], ends: dict[int, tuple[int, bool]]) -> list[tuple[int, int]]:
    """Those elements that no other one of them holds: first tag, end tag."""
    found, reached = [], -1
    for k in sorted(starts):
        if k >= reached:
            reached = max(ends[k][0], k + 1)
            found.append((k, reached))
    return found


def side_elements(page: str, tags: list[re.Match], ends: dict[int, tuple[int, bool]]) -> set[int]:
    """Start tags of the elements to pass over."""
    names = [(m["name"] or "").lower() for m in tags]
    side = {k: kind for k in ends if (kind := apartness(names[k], tags[k]["more"]))}
    if not side:
        return set()

    # Sentences, other texts, main headings and marks before each tag.
    sentences, texts, headings, marks, block = [0], [0], [0], [0], 0.0
    for k, m in enumerate(tags):
        if names[k] in BLOCKS:
            block = 0.0
        before, to = block, tags[k + 1].start() if k + 1 < len(tags) else len(page)
        block += n_words(page[m.end():to])
        sentences.append(sentences[-1] + (before < SENTENCE <= block))
        texts.append(texts[-1] + (before == 0 < block))
        headings.append(headings[-1] + (names[k] == "h1" and not m["end"]))
        marks.append(marks[-1] + (names[k] in MARKS and k in ends and k not in side))

    def within(total: list[int], k: int) -> int:
        return total[max(ends[k][0], k + 1)] - total[k]

    marked = outermost((k for k in ends if names[k] in MARKS and k not in side), ends)
    inside_mark = set()
    for a, b in marked:
        inside_mark.update(range(a, b))
    # A title's own surroundings, such as an article's header, are no side matter.
    side = {k: kind for k, kind in side.items() if kind == SURELY or names[k] not in HEADINGS
            and not (within(headings, k) and (k in inside_mark or kind == MAYBE and names[k] != "header") and not within(sentences, k))}

    def leaves(total: list[int], passed: set[int]) -> bool:
        """Whether any is left, on a page with marks inside them."""
        gone = set()
        for k, end in outermost(passed, ends):
            gone.update(range(k, end))
        return any(total[k + 1] > total[k] and k not in gone for k in inside_mark or range(len(tags)))

    every = set(side)
    around = {k for k in every if side[k] < SURELY and (within(marks, k) or within(headings, k))}
    choices = [every, every - around, {k for k in every - around if side[k] >= LIKELY}, {k for k in every if side[k] == SURELY}]
    wanted = [sentences, texts] if inside_mark else [[a + b for a, b in zip(sentences, headings)], texts]
    return next((passed for total in wanted for passed in choices if leaves(total, passed)), every)


def pieces(page: str, narrow: bool = True) -> Iterator[tuple[str, str]]:
    """Text (``"", text``) and tags (``name, ""``; closing ones as ``/name``) in
    page order.  Elements passed over, comments and the like give ``-``, and so
    does what stands outside the page's marks if ``narrow``."""
    tags = list(TOKEN.finditer(page))
    ends = element_ends(tags)
    side = side_elements(page, tags, ends)
    gone = outermost(side, ends)
    found, at, k, skip = [], 0, 0, dict(gone)
    while k < len(tags):
        m = tags[k]
        if m.start() > at:
            found.append(("", page[at:m.start()]))
        at = m.end()
        name = (m["name"] or "").lower()
        if k in skip:
            found.append(("-", ""))
            k, own = ends[k]
            if not own:
                at = tags[k].start() if k < len(tags) else len(page)
                continue
            at = tags[k].end()
        else:
            found.append((("/" if m["end"] else "") + name if name else "-", ""))
        k += 1
    if at < len(page):
        found.append(("", page[at:]))
    return iter(within_marks(found) if narrow else found)


def within_marks(found: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """What the marks hold, with ``-`` between them; everything if there are no
    marks or only others hold a main heading."""
    depth, inside = 0, []
    for tag, _ in found:
        depth += tag in MARKS
        inside.append(depth > 0)
        depth = max(depth - (tag[:1] == "/" and tag[1:] in MARKS), 0)
    titles = {held for (tag, _), held in zip(found, inside) if tag == "h1"}
    if True not in inside or titles == {False}:
        return found
    return [piece if held else ("-", "") for k, (piece, held) in enumerate(zip(found, inside)) if held or k and inside[k - 1]]


def count_tags(page: str) -> Counter:
    """How often each tag stands inside and outside the text that a page marks
    as its main text."""
    seen, inside = Counter(), 0
    for tag, _ in pieces(page, narrow=False):
        name = tag.lstrip("/")
        if name in MARKS:
            inside += -1 if tag[0] == "/" else 1
        elif name:
            seen[name, "inside" if inside > 0 else "outside"] += 1
    return seen


def learn_costs(pages: DataFrame, html_col: str = "html", limit: int = LABELLED_PAGES) -> Costs:
    """Cost of each tag, from the first pages of the table that mark their main
    text, up to ``limit``.  Spark reads no more of the table than that takes."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.column(0):
                seen = count_tags(page.as_py())
                yield pa.RecordBatch.from_pydict({"tags": [[t for t, _ in seen]], "places": [[p for _, p in seen]],
                                                  "n": pa.array([list(seen.values())], pa.list_(pa.int64()))})

    marked = pages.select(html_col).where(F.col(html_col).rlike("(?i)<(article|main)[\\s>]"))
    seen = Counter()
    for row in marked.mapInArrow(counted, "tags array<string>, places array<string>, n array<long>").take(limit):
        seen.update(dict(zip(zip(row.tags, row.places), row.n)))
    return tag_costs(seen)


def tag_costs(seen: Counter) -> Costs:
    costs = dict.fromkeys(MARKS, 0.0)
    for tag in ({t for t, _ in seen} | PROSE | {"-"}) - MARKS:
        inside = seen[tag, "inside"] + (100 if tag in PROSE else 1)
        outside = seen[tag, "outside"] + 1
        costs[tag] = OUTSIDE_COST * outside / (inside + outside)
    return costs


def main_text(page: str | None, costs: Costs) -> str:
    """The page's main text: character references decoded, white space inside
    a block made one space, blocks joined by line breaks."""
    tokens = list(pieces(page or ""))
    best, best_from, best_to = 0.0, 0, 0
    total, begin = 0.0, 0
    for k, (tag, text) in enumerate(tokens):
        total += n_words(text) if not tag else -costs.get(tag.lstrip("/"), OUTSIDE_COST / 2)
        if total <= 0:
            total, begin = 0.0, k + 1
        elif total > best:
            best, best_from, best_to = total, begin, k + 1
    blocks, block = [], []
    for tag, text in [*tokens[best_from:best_to], ("p", "")]:
        name = tag.lstrip("/")
        if name in BLOCKS:
            blocks.append(" ".join(html.unescape("".join(block)).split()))
            block = []
        else:
            block.append(text or (" " if name == "br" else ""))
    return "\n".join(b for b in blocks if b)


def add_main_text(pages: DataFrame, costs: Costs, html_col: str = "html", name: str = "text") -> DataFrame:
    """Add each page's main text.  A null or empty page, or one without any
    words, gives an empty text.  A column of that name is replaced, others
    pass through."""
    @F.arrow_udf("string")
    def extracted(column: pa.Array) -> pa.Array:
        return pa.array((main_text(page.as_py(), costs) for page in column), pa.string())

    return pages.withColumn(name, extracted(F.col(html_col)))


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = corpus(spark, root, "pages").select("page_id", "url", "html")
    return add_main_text(pages, learn_costs(pages)).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
