"""Main text of web pages by wrappers inferred from the pages of a host.

A page is a stream of tokens: one per block of text, named by the elements that
enclose it. Streams of a host are aligned one after another into a union-free
regular expression, the host's wrapper. Runs of like tokens become repeated
groups; where streams differ, the tokens of either become optional groups. Every
token is a text slot, which remembers how much text it has had, how much of it in
links, and whether it was ever different: the same words around different articles
belong to the template. Which of the other slots make up the article is decided on each page,
as a host may have several templates and pages of very different lengths.

Streams are first reduced to their repeated groups, and equal ones are counted
together, so that a host with very many pages has few of them to align.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.storage import saved
from panelcast.session import ship_package

TAG = re.compile(r"<(?:(!--)|(/?)([a-zA-Z][a-zA-Z0-9-]*)|[!?])")
TAG_END = re.compile("[>\"']")
# Elements whose content is no text of the page, and controls, whose labels aren't either.
RAW = frozenset("script style noscript template textarea title svg iframe".split())
CONTROLS = frozenset("button select option datalist".split())
# Elements nested more deeply count as part of the last one, as browsers have it.
DEEPEST = 512
NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
SPACES = re.compile(r"\s+")

# Elements that begin and end a block of text; all others are part of its line.
BLOCKS = frozenset(
    "html head body header footer nav main article section aside div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th "
    "caption blockquote pre figure figcaption form fieldset address details summary dialog hr".split()
)
# Blocks that hold text only: they end where the next block begins.
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 dt dd li hr".split())
# Elements, and words in the names of elements, that hold no article text.
ASIDE = frozenset("nav footer aside header dialog head".split())
NOTICE = re.compile(
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|menu|nav\w*|sidebar|side|footer|header|masthead|breadcrumbs?|cookies?|consent|notice|popup|modal"
    r"|comment(?!ary)\w*|discussion|replies|respond|disqus|share|social|related|recommend\w*|newsletter|subscribe|login|search|pagination|widget|copyright)",
    re.IGNORECASE,
)
WORD = re.compile(r"[^\W\d_]+")
# Elements whose names say something of the whole page or article.
WHOLE = frozenset("html body main article".split())
HEADING = re.compile(r"/h[1-6][^/]*$")
# A text is the template's if it is the same around so many different articles.
SEVERAL = 3


class Block(NamedTuple):
    """A block of text, the path of the elements around it, its characters in links, and what may be asides around it.

    ``asides`` has (path, sign) of the elements that may hold no article text; no sign if they never do.
    """

    path: str
    text: str
    linked: int
    asides: tuple[tuple[str, str], ...]


class Element(NamedTuple):
    """An open element: its tag, and path and asides of the text in it."""

    tag: str
    path: str
    asides: tuple[tuple[str, str], ...]


@lru_cache(100_000)
def label(name: str, attributes: str) -> str:
    """An element in a path: its tag, a sign if its names are those of an aside, and its first class.

    Ids, digits and further classes often belong to a single page or topic. Without
    them, pages of one template have the same paths.

    The sign is ! if one of the names says nothing else, as in "sidebar", and ? if it
    is part of a longer one, as in "has-sidebar"; ^ stands for a header.
    """
    if name in WHOLE:
        return name
    sign = "!" if name == "form" else ""
    kind = ""
    for attribute, *values in NAMED.findall(attributes):
        marks = "".join(values).split()
        if attribute.lower() == "class" and marks:
            kind = "." + "-".join(WORD.findall(marks[0]))
        for mark in marks:
            words = WORD.findall(mark.lower())
            notices = [word for word in words if NOTICE.fullmatch(word)]
            if set(notices) == {"header"}:
                sign = sign or "^"
            elif notices:
                sign = "!" if len(notices) == len(words) or sign == "!" else "?"
    return name + sign + kind


def markup(page: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Start, end, slash, tag and attributes of each tag; comments, scripts and the like have no tag.

    The page is read once from front to back, whatever quotes or tags are left open.
    """
    at, quoted = 0, {'"': True, "'": True}
    while m := TAG.search(page, at):
        if m[1] or not m[3]:
            end = page.find("-->" if m[1] else ">", m.end())
            at = len(page) if end < 0 else end + (3 if m[1] else 1)
            yield m.start(), at, "", "", ""
            continue
        end = m.end()
        while (stop := TAG_END.search(page, end)) and stop[0] != ">":
            close = page.find(stop[0], stop.end()) if quoted[stop[0]] else -1
            quoted[stop[0]] = close >= 0
            end = max(close + 1, stop.end())
        if stop:
            end = stop.end()
        else:
            # A quote was left open: from here on, quotes no longer hide the end of a tag.
            quoted = dict.fromkeys(quoted, False)
            end = page.find(">", m.end()) + 1
            if not end:
                return
        tag, attributes = m[3].lower(), page[m.end() : end - 1]
        if tag in RAW and not m[2]:
            close = re.compile(f"</{tag}[^>]*>?", re.IGNORECASE).search(page, end)
            end, tag = close.end() if close else len(page), ""
        yield m.start(), end, m[2], tag, attributes
        at = end


def opened(parent: Element | None, tag: str, attributes: str) -> Element:
    """The element in its parent, with the signs that it or those around it may be asides."""
    name = label(tag, attributes)
    path, around = (f"{parent.path}/{name}", parent.asides) if parent else (name, ())
    sign = name.partition(".")[0][len(tag) :]
    inside = in_article(parent.path) if parent else False
    # A header within an article holds its title, and a paragraph's longer name may be its topic.
    if tag in ASIDE and not (tag == "header" and inside):
        around = (*around, (path, ""))
    elif sign and not (sign == "^" and inside) and not (sign == "?" and tag in LEAVES):
        around = (*around, (path, sign))
    return Element(tag, path, around)


def blocks(page: str) -> list[Block]:
    """The blocks of a page in order, with character references decoded and white space joined."""
    found: list[Block] = []
    around: list[Element] = []
    tags: Counter[str] = Counter()
    text: list[str] = []
    linked = [0, 0]  # open links, characters in them
    control = ""

    def close() -> None:
        joined = SPACES.sub(" ", html.unescape("".join(text))).strip()
        if joined:
            last = around[-1] if around else Element("", "", ())
            found.append(Block(last.path, joined, min(len(joined), linked[1]), last.asides))
        text.clear()
        linked[1] = 0

    def add(piece: str) -> None:
        if not control:
            text.append(piece)
            if linked[0]:
                linked[1] += len(piece)

    end = 0
    for start, after, slash, name, attributes in markup(page):
        add(page[end:start])
        end = after
        if name == "br":
            add(" ")
        elif name == "a":
            linked[0] = 0 if slash else 1
        elif name in CONTROLS:
            # A list of options goes on after each of them.
            control = (control if control != name else "") if slash else control or name
            text.append(" ")
        elif name in BLOCKS:
            close()
            control = ""
            if slash:
                while tags[name]:
                    last = around.pop().tag
                    tags[last] -= 1
                    if last == name:
                        break
                continue
            if around and around[-1].tag in LEAVES and not (around[-1].tag in ("li", "dd") and name not in ("li", "dt", "dd")):
                tags[around.pop().tag] -= 1
            if not attributes.rstrip().endswith("/") and name != "hr" and len(around) < DEEPEST:
                around.append(opened(around[-1] if around else None, name, attributes))
                tags[name] += 1
    add(page[end:])
    close()
    return found


class Slot(NamedTuple):
    """A token of a wrapper: characters, characters in links, hashes of different articles, and of its text while always the same."""

    path: str
    repeated: bool
    optional: bool
    size: int
    linked: int
    articles: list[str]
    same: str | None


def article_hash(page: list[Block]) -> str:
    """Equal for copies of an article, whatever adverts and menus are around it."""
    text = [block for block in page if all(sign in ("?", "^") for _, sign in block.asides) and block.linked < len(block.text)]
    text = [block for block in text if in_article(block.path)] or text
    return xxhash.xxh3_64_hexdigest("\n".join(block.text for block in text))


def folded(page: list[Block]) -> list[Slot]:
    """A page's stream with each run of like tokens as one repeated group."""
    article = [article_hash(page)]
    slots: list[Slot] = []
    for path, run in groupby(page, key=lambda block: block.path):
        group = list(run)
        text = "\n".join(block.text for block in group)
        slots.append(Slot(path, len(group) > 1, False, sum(len(block.text) for block in group), sum(block.linked for block in group), article, xxhash.xxh3_64_hexdigest(text)))
    return slots


def both(x: Slot, y: Slot) -> Slot:
    """One token for two like ones, of different pages."""
    articles = x.articles if x.articles == y.articles else sorted({*x.articles, *y.articles})[:SEVERAL]
    return Slot(x.path, x.repeated or y.repeated, x.optional or y.optional, x.size + y.size, x.linked + y.linked, articles, x.same if x.same == y.same else None)


def aligned(wrapper: list[Slot], stream: list[Slot]) -> list[Slot]:
    """The wrapper that also fits ``stream``: tokens that only one of them has become optional."""
    merged: list[Slot] = []
    matcher = SequenceMatcher(None, [s.path for s in wrapper], [s.path for s in stream], autojunk=False)
    for kind, a, b, c, d in matcher.get_opcodes():
        if kind == "equal":
            merged += map(both, wrapper[a:b], stream[c:d])
        else:
            merged += [slot._replace(optional=True) for slot in (*wrapper[a:b], *stream[c:d])]
    # Optional groups of the same token that now stand side by side are one repeated group.
    out: list[Slot] = []
    for slot in merged:
        if out and out[-1].path == slot.path:
            out[-1] = both(out[-1], slot)._replace(repeated=True, optional=out[-1].optional and slot.optional, same=None)
        else:
            out.append(slot)
    return out


def text_slots(wrapper: list[Slot]) -> list[str]:
    """Paths of the slots whose text isn't mostly links, nor the same around several different articles.

    An article may have lists of links, and headings that other articles have too.
    """

    def counts(slot: Slot) -> bool:
        within = in_article(slot.path)
        template = slot.same and len(slot.articles) >= SEVERAL and not (within and HEADING.search(slot.path))
        return (within or 2 * slot.linked <= slot.size) and not template

    return sorted({slot.path for slot in wrapper if counts(slot)})


def in_article(path: str) -> bool:
    return "/article/" in f"/{path}/" or "/main/" in f"/{path}/"


def outside_asides(found: list[Block]) -> list[Block]:
    """The blocks that aren't in menus, adverts, comments and the like.

    An element's name doesn't count if it holds most of the text: "has-sidebar" may
    be said of the whole content. A name such as "comments", which says nothing
    else, still counts where an article has paragraphs elsewhere.
    """
    found = [block for block in found if all(sign for _, sign in block.asides)]
    sizes: Counter[str] = Counter()
    for block in found:
        for element, _ in block.asides:
            sizes[element] += len(block.text)
    whole = sum(len(block.text) for block in found)
    elsewhere = any(in_article(block.path) and not block.asides and not HEADING.search(block.path) for block in found)
    return [block for block in found if all(2 * sizes[element] > whole and not (sign == "!" and elsewhere) for element, sign in block.asides)]


def main_blocks(page: list[Block], paths: set[str]) -> list[Block]:
    """The blocks of a page's main text, out of those in the slots ``paths``.

    Where article or main elements hold at least half of the page's text, the main
    text is all that they have, with a title before them and what follows it.
    On other pages it is the text of all slots.
    """
    found = outside_asides([block for block in page if block.path in paths])
    inside = [in_article(block.path) for block in found]
    if 2 * sum(len(block.text) for block, within in zip(found, inside) if within) < sum(len(block.text) for block in found) or not found:
        return found
    first = inside.index(True)
    title = next((i for i, block in enumerate(found[:first]) if block.path.rpartition("/")[2].partition(".")[0] == "h1"), first)
    return found[title:first] + [block for block, within in zip(found, inside) if within]


SLOTS = "slots array<struct<path:string,repeated:boolean,optional:boolean,size:bigint,linked:bigint,articles:array<string>,same:string>>"


def host(url: str) -> Column:
    """The host of an address, in lower case; empty if it has none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def host_wrappers(pages: DataFrame) -> DataFrame:
    """(host, slots): the wrapper of each host, from all its pages."""
    ship_package()
    slot = pa.list_(pa.struct([("path", pa.string()), ("repeated", pa.bool_()), ("optional", pa.bool_()), ("size", pa.int64()), ("linked", pa.int64()), ("articles", pa.list_(pa.string())), ("same", pa.string())]))

    def combined(streams: dict[tuple[str, str], list[Slot]]) -> pa.Table:
        rows = [(key, [s._asdict() for s in slots]) for (key, _), slots in streams.items()]
        return pa.table({"host": pa.array([k for k, _ in rows], pa.string()), "slots": pa.array([s for _, s in rows], slot)})

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One stream per host and shape, for each task."""
        streams: dict[tuple[str, str], list[Slot]] = {}
        for batch in batches:
            for key, page in zip(batch.column("host").to_pylist(), batch.column("html")):
                stream = folded(blocks(page.as_py() or ""))
                shape = "\n".join(s.path for s in stream)
                streams[key, shape] = aligned(streams[key, shape], stream) if (key, shape) in streams else stream
                if len(streams) > 5000:
                    yield from combined(streams).to_batches()
                    streams = {}
        yield from combined(streams).to_batches()

    def align(table: pa.Table) -> pa.Table:
        streams = [[Slot(**s) for s in slots] for slots in table.column("slots").to_pylist()]
        streams.sort(key=lambda slots: (-len(slots), [s.path for s in slots], str(slots)))
        wrapper = streams[0]
        for stream in streams[1:]:
            wrapper = aligned(wrapper, stream)
        return combined({(table.column("host")[0].as_py(), ""): wrapper})

    schema = f"host string, {SLOTS}"
    streams = pages.select("host", "html").mapInArrow(fold, schema)
    # A host with many shapes is aligned in parts first.
    part = F.pmod(F.xxhash64(F.transform("slots", lambda s: s["path"])), F.lit(64))
    partly = streams.withColumn("part", part).groupBy("host", "part").applyInArrow(align, schema)
    return partly.groupBy("host").applyInArrow(align, schema)


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of each page: page_id, url, text and ``n_chars``, its code points.

    Blocks of the article stand in page order, with an empty line between them. A
    page whose html is null or empty, or without an article, has an empty text.
    Pages without a host in their address share a wrapper. Other columns are ignored.
    """
    ship_package()
    pages = pages.select("page_id", "url", "html", host("url").alias("host"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [text_slots([Slot(**s) for s in slots]) for slots in batch.column("slots").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(paths, pa.list_(pa.string()))], names=["host", "paths"])

    wrappers = saved(host_wrappers(pages).mapInArrow(choose, "host string, paths array<string>"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, paths in zip(batch.column("html"), batch.column("paths")):
                chosen = set(paths.as_py() or ())
                texts.append("\n\n".join(block.text for block in main_blocks(blocks(page.as_py() or ""), chosen)))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.join(wrappers, "host", "left").select("page_id", "url", "html", "paths").mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint")
