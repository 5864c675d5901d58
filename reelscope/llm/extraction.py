"""Main text of web pages, by a vote of the pages of each host.

Pages of a host share a layout, so the container that holds the article sits
at the same place in them.  Each page names the container that looks most like an
article; places are compared as paths of tags and classes in which numbers are
generalised.  The path that wins most votes of a host then decides for all its
pages, also for those on which an advert is longer than the article.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as sf
from pyspark.sql.types import LongType, StringType, StructField, StructType

from reelscope.llm.tables import join_groups, saved

#: A comment, or a tag with its attributes; a quoted value may hold '>'.
TAG = re.compile(r"""<!--|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"'<]++|"[^"<]*+"|'[^'<]*+'|["'])*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""")
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
UNSEEN = re.compile(r"display\s*:\s*none", re.I)

#: Elements whose content is not markup, or no text of the page.
UNREAD = set("script style title noscript template textarea svg iframe object select datalist button".split())
#: Those that go on to the end of the page if they have no end tag.
RAW = set("script style title textarea".split())
#: Those that cannot hold another of their kind, so a second start tag shows that the end tag is missing.
SINGLE = set("noscript iframe select datalist button".split())
#: Elements that hold blocks; the others that start a new block follow.
CONTAINERS = set("html body main article section div aside nav header footer form ul ol dl table tbody thead tr td th figure blockquote details fieldset dialog center".split())
BLOCKS = CONTAINERS | set("p h1 h2 h3 h4 h5 h6 li dt dd pre hr address figcaption caption summary legend".split())
#: Containers that are never part of an article, by tag and by the first or last
#: word of a class, id or role: 'sidebar-left' and 'post-sidebar' are sidebars,
#: 'has-sidebar' and 'content-with-sidebar' have one.
ASIDE = set("nav footer aside form dialog".split())
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs menu nav navbar navigation newsletter notice notices popup "
    "promo promoted related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Those that stay apart however much text they hold, as long as there is other text.
NEVER_MAIN = set("comment commentlist comments consent cookie cookies disqus footer replies reply respond".split())
#: Words before the last one with which a name tells what its element contains.
HOLDS = {"has", "have", "no", "with", "without"}
#: The header of one of these belongs to the text; others, outside an article, to the site.
ARTICLE_WORDS = {"article", "content", "entry", "post", "story"}

Block = tuple[tuple[str, ...], bool, int, str]


def _step(tag: str, attributes: str, in_article: bool) -> tuple[str, bool, bool]:
    """A container's part of the path, whether it looks set apart, and whether it
    stays so however long it is."""
    given: dict[str, str] = {}
    for name, *value in ATTRIBUTE.findall(attributes):
        given.setdefault(name.lower(), "".join(value))
    names = " ".join(given.get(key, "") for key in ("class", "id", "role"))
    names = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", names).lower().split()
    words: set[str] = set()
    site_header = tag == "header"
    for name in names:
        parts = re.split(r"[^a-z]+", name)
        words.add(parts[0])
        if HOLDS.isdisjoint(parts[:-1]):
            words.add(parts[-1])
            site_header |= parts[-1] == "header"
    site_header &= not in_article and words.isdisjoint(ARTICLE_WORDS)
    named = tag not in ("html", "body", "article", "main")
    firm = tag == "footer" or named and not words.isdisjoint(NEVER_MAIN)
    apart = firm or tag in ASIDE or named and (site_header or not words.isdisjoint(ASIDE_WORDS))
    hidden = given.get("hidden", "until-found").lower() != "until-found" or given.get("aria-hidden", "").strip().lower() == "true"
    step = ".".join([tag, *(re.sub(r"\d+", "0", name) for name in names)])
    return step, apart or hidden or bool(UNSEEN.search(given.get("style", ""))), firm


def blocks(html: str | None) -> list[Block]:
    """The text blocks of a page in order: the path of containers around each,
    whether one of them is set apart, the characters inside links, and the text
    with each run of white space as one space.  Missing end tags are tolerated.

    A container with most of the page's text outside links is not set apart, even
    if its name says so: some pages are one large form.  But comments, footers and
    cookie notices stay apart while there is other text, and so does anything apart
    by its tag beside a marked article."""
    html = html or ""
    # the last is the place in sizes, -1 if not set apart; the page itself holds everything
    stack: list[tuple[str, str, int]] = [("", "page", -1)]
    found: list[tuple[tuple[str, ...], list[int], int, str]] = []
    sizes: list[int] = []  # text outside links in each container that looks set apart
    asides: set[int] = set()  # those of them that are so by their tag
    firm: set[int] = set()  # those that are comments, footers or the like
    parts: list[str] = []
    linked, link_from, at = 0, -1, 0
    endless: set[str] = set()  # elements with no end tag in the rest of the page

    def close() -> None:
        nonlocal linked, link_from
        text = " ".join(unescape("".join(parts)).split())
        if text:
            inside = linked + (sum(map(len, parts)) - link_from if link_from >= 0 else 0)
            apart = [s[2] for s in stack if s[2] >= 0]
            found.append((tuple(s[1] for s in stack), apart, min(inside, len(text)), text))
            for place in apart:
                sizes[place] += len(text) - found[-1][2]
        parts.clear()
        linked, link_from = 0, 0 if link_from >= 0 else -1

    while tag := TAG.search(html, at):
        parts.append(html[at : tag.start()])
        at = tag.end()
        if tag[0] == "<!--":
            end = html.find("-->", at)
            at = end + 3 if end >= 0 else len(html)
        if not tag[2]:
            continue
        name, ends = tag[2].lower(), bool(tag[1])
        if name in UNREAD and not ends:
            if not tag[3].endswith("/") and name not in endless:
                start = "?" if name in SINGLE else ""
                end = re.compile(rf"<(/){start}{re.escape(name)}\b[^>]*>", re.I).search(html, at)
                if end and end[1]:
                    at = end.end()
                elif name in RAW:
                    at = len(html)
                elif not end:
                    endless.add(name)
        elif name == "a":
            if ends and link_from >= 0:
                linked, link_from = linked + sum(map(len, parts)) - link_from, -1
            elif not ends:
                link_from = sum(map(len, parts))
        elif name == "br":
            parts.append(" ")
        elif name in BLOCKS:
            close()
            if name in CONTAINERS:
                if not ends:
                    in_article = any(s[0] in ("article", "main") for s in stack)
                    step, apart, stays = _step(name, tag[3], in_article)
                    stack.append((name, step, len(sizes) if apart else -1))
                    if apart:
                        asides.update([len(sizes)] if name in ASIDE else [])
                        firm.update([len(sizes)] if stays else [])
                        sizes.append(0)
                elif any(s[0] == name for s in stack):
                    while stack.pop()[0] != name:
                        pass
    parts.append(html[at:])
    close()
    most = sum(len(text) - inside for _, _, inside, text in found) / 2
    large = {place for place, size in enumerate(sizes) if size > most}
    for place in large & asides:
        if any(place not in apart and any(step.split(".")[0] in ("article", "main") for step in path) for path, apart, _, _ in found):
            large.remove(place)
    if any(inside < len(text) and firm.isdisjoint(apart) and large.issuperset(apart) for _, apart, inside, text in found):
        large -= firm
    return [(path, not large.issuperset(apart), inside, text) for path, apart, inside, text in found]


def best_container(page: list[Block]) -> str | None:
    """Path of the container that looks most like an article: much text of its own
    beside what is linked or set apart; the innermost of equal ones.  The page itself
    is chosen if no container has any."""
    own: dict[tuple[str, ...], int] = defaultdict(int)
    everything: dict[tuple[str, ...], int] = defaultdict(int)
    for path, apart, linked, text in page:
        for depth in range(1, len(path) + 1):
            everything[path[:depth]] += len(text)
            own[path[:depth]] += 0 if apart else len(text) - linked

    def rank(path: tuple[str, ...]) -> tuple[bool, float, int, tuple[str, ...]]:
        named = 2 if path[-1].split(".")[0] in ("article", "main") else 1
        return len(path) > 1 and own[path] > 0, named * own[path] * (own[path] / everything[path]) ** 2, len(path), path

    best = max(own, key=rank, default=())
    return " ".join(best) if best and own[best] else None


def main_text(page: list[Block], winner: str | None) -> str:
    """The blocks inside the winning container, or inside the page's own best one
    if it lacks that; blocks set apart are left out."""
    for wanted in (winner, best_container(page)):
        path = tuple(wanted.split(" ")) if wanted else None
        text = [b[3] for b in page if path and b[0][: len(path)] == path and not b[1]]
        if text:
            return "\n\n".join(text)
    return "" if any(len(b[0]) > 1 for b in page) else "\n\n".join(b[3] for b in page)


def host_of(url: str) -> Column:
    """The host in an address, in lower case; empty if there is none."""
    return sf.lower(sf.coalesce(sf.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), sf.lit("")))


def host_paths(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``host``, its number of ``pages`` and the ``path`` most of them vote for, ties
    to the path that comes last by code point.  Votes are counted in every
    task before they are shuffled, so a host may have any share of the pages."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [best_container(blocks(html.as_py())) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(paths, pa.string())], names=["host", "path"])

    votes = pages.select(host_of(url_col).alias("host"), sf.col(html_col).alias("html")).mapInArrow(vote, "host string, path string")
    counted = votes.groupBy("host", "path").agg(sf.count("*").alias("votes"))
    rank = sf.struct(sf.col("path").isNotNull().alias("some"), "votes", "path")
    return counted.groupBy("host").agg(sf.max_by("path", rank).alias("path"), sf.sum("votes").alias("pages"))


def extract_pages(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", most_hosts: int = 200_000
) -> DataFrame:
    """For every page ``id_col``, ``url_col``, ``text`` (its main text, blocks parted by
    an empty line) and ``n_chars``.

    A null or empty page has an empty text.  Pages without a host vote together.
    The winning paths of up to ``most_hosts`` hosts are sent to every task; with
    more, pages and hosts are joined by a shuffle in which no host is gathered
    in one task.
    """
    winners = saved(host_paths(pages, url_col, html_col))
    hosts, total = winners.agg(sf.count("*"), sf.coalesce(sf.sum("pages"), sf.lit(0))).first()
    chosen = pages.select(
        sf.col(id_col).alias("id"), sf.col(url_col).alias("url"), sf.col(html_col).alias("html"), host_of(url_col).alias("host")
    )
    if hosts <= most_hosts:
        joined = chosen.join(sf.broadcast(winners), "host", "left")
    else:
        joined = join_groups(chosen, winners, "host", "pages", total)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(blocks(h.as_py()), p.as_py()) for h, p in zip(batch.column("html"), batch.column("path"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=schema.names,
            )

    schema = StructType(
        [
            StructField(id_col, chosen.schema["id"].dataType),
            StructField(url_col, chosen.schema["url"].dataType),
            StructField("text", StringType()),
            StructField("n_chars", LongType()),
        ]
    )
    return joined.select("id", "url", "html", "path").mapInArrow(extract, schema)
