"""Extracting the main text of web pages with wrappers inferred per host.

Pages of one host come from the same template.  A wrapper is inferred from a
few of them as a union-free regular expression over text blocks: the token
streams of the pages are aligned one after the other, and each mismatch
becomes an optional group, a repeated group or a text slot.  The wrapper tells
which part of the template holds the article; that part is then read from
every page of the host.
"""

from __future__ import annotations

import html
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import store
from tidemark.sources.tables import read_table

PAGES_PER_HOST = 8
LONGEST_GROUP = 4
MOST_OF_TEXT = 0.7
PAGES_OF_A_TEMPLATE = 4

# A tag ends at the next < at the latest, except in quotes, so broken tags are passed in linear time.
MARKUP = re.compile(r"<!--.*?(?:-->|$)|<[!?][^<>]*>|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements whose content is not text of the page.
RAW = {"script", "style", "noscript", "template", "iframe", "textarea", "title", "svg", "object", "select", "option"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
# Elements that a new one of the same group ends.
ENDED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}}
# Parts of a page that are never its article, by element and by words in class, id and role.
ASIDE = {"nav", "footer", "aside", "form", "button", "menu", "dialog"}
ASIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "sponsored", "promo", "banner", "sidebar", "nav", "navbar",
               "navigation", "menu", "breadcrumb", "breadcrumbs", "footer", "cookie", "cookies", "consent", "notice", "notices",
               "related", "share", "sharing", "social", "newsletter",
               "subscribe", "popup", "modal", "login", "search", "widget", "complementary", "contentinfo"}
# Names that hide an inline element as well.
ADVERT_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "sponsored", "promo"}
READER_NAMES = {"comment", "comments", "disqus", "replies", "reply"}
# Elements that hold the page or its article, whatever their names say.
NEVER_ASIDE = {"html", "body", "main", "article"}


def element_names(attributes: str) -> str:
    """The element's class, id and role in lower case."""
    return " ".join("".join(m) for m in NAMES.findall(attributes)).lower()


def text_blocks(page: str) -> list[tuple[str, str]]:
    """The page's texts in order, each with the path of block elements around it.

    Character references are decoded and white space becomes one blank.  An
    element that is never an article is marked with ``!`` in the path, one
    that only its names call so with ``?``, or ``~`` for readers' comments.
    Inline elements that are named as adverts are left out.
    """
    blocks: list[tuple[str, str]] = []
    open_elements: list[tuple[str, str]] = []
    parts: list[str] = []
    hidden: list[str] = []  # an inline advert and the inline elements open in it
    hidden_in = 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append(("/".join(label for _, label in open_elements), text))

    at, end = 0, len(page)
    while at < end:
        found = MARKUP.search(page, at)
        if not hidden:
            parts.append(page[at:found.start() if found else end])
        if not found:
            break
        at = found.end()
        closing, name, attributes = found[1], (found[2] or "").lower(), found[3] or ""
        if not name:
            continue
        if name in RAW and not closing:
            stop = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
            at = stop.end() if stop else end
        elif name == "br":
            parts.append(" ")
        elif name in INLINE:
            if closing and name in hidden:
                del hidden[len(hidden) - 1 - hidden[::-1].index(name):]
            elif not closing and (hidden or ADVERT_NAMES & set(re.split(r"[^a-z]+", element_names(attributes)))):
                hidden_in = hidden_in if hidden else len(open_elements)
                hidden.append(name)
        else:
            end_block()
            if name in EMPTY:
                continue
            names = [n for n, _ in open_elements]
            if closing:
                if name in names:
                    del open_elements[len(names) - 1 - names[::-1].index(name):]
                if len(open_elements) < hidden_in:
                    hidden.clear()
                continue
            # An open paragraph ends where any block begins; list items and cells end at the next.
            if names and (names[-1] == "p" or names[-1] in ENDED_BY_NEXT.get(name, ())):
                open_elements.pop()
            words = element_names(attributes)
            page_header = name == "header" and not {"article", "main"} & set(names)
            named = set(re.split(r"[^a-z]+", words)) if name not in NEVER_ASIDE else set()
            mark = "!" if name in ASIDE or page_header else "~" if named & READER_NAMES else "?" if named & ASIDE_NAMES else ""
            label = name + "".join("." + w for w in words.split()[:1])
            open_elements.append((name, mark + label.replace("/", "")))
    end_block()
    return blocks


@dataclass
class Group:
    """Part of a wrapper: one or more block paths, possibly repeated or optional, with the texts seen there."""

    paths: tuple[str, ...]
    repeated: bool
    optional: bool
    chars: int
    text: str | None  # None once texts differ: a slot


def fold(blocks: list[tuple[str, str]]) -> list[Group]:
    """Turn a page into groups; paths that follow each other again become a repeated group."""
    groups: list[Group] = []
    at = 0
    while at < len(blocks):
        for length in range(1, LONGEST_GROUP + 1):
            paths = tuple(p for p, _ in blocks[at:at + length])
            end = at + length
            while len(paths) == length and tuple(p for p, _ in blocks[end:end + length]) == paths:
                end += length
            if end > at + length:
                break
        else:
            paths, end = (blocks[at][0],), at + 1
        texts = [t for _, t in blocks[at:end]]
        groups.append(Group(paths, end - at > len(paths), False, sum(map(len, texts)), texts[0] if len(texts) == 1 else None))
        at = end
    return groups


def align(wrapper: list[Group], page: list[Group]) -> list[Group]:
    """Generalise a wrapper so that it also describes ``page``."""
    merged: list[Group] = []
    matcher = SequenceMatcher(None, [g.paths for g in wrapper], [g.paths for g in page], autojunk=False)
    for kind, a, b, c, d in matcher.get_opcodes():
        if kind == "equal":
            merged += [Group(old.paths, old.repeated or new.repeated, old.optional, old.chars + new.chars,
                             old.text if old.text == new.text else None)
                       for old, new in zip(wrapper[a:b], page[c:d])]
        else:
            merged += [Group(g.paths, g.repeated, True, g.chars, g.text) for g in wrapper[a:b] + page[c:d]]
    return merged


def is_aside(path: str, excused: list[str]) -> bool:
    """Whether a marked element is in the path that is not one of the ``excused``."""
    steps = path.split("/")
    return any(step[:1] in ("!", "?", "~") and "/".join(steps[:depth]) not in excused for depth, step in enumerate(steps, 1))


def excused_elements(wrapper: list[Group]) -> list[str]:
    """Elements named like an aside that hold most of the slots' text, such as a wrapper of the whole page.

    Readers can write more than the article has, so an element named for
    comments must also hold the title or the article element.
    """
    chars: dict[str, int] = {}
    titled = set()
    for group in wrapper:
        for path in group.paths:
            if "!" not in path:
                steps = path.split("/")
                for depth in range(len(steps) + 1):
                    prefix = "/".join(steps[:depth]) if depth else None
                    chars[prefix] = chars.get(prefix, 0) + (group.chars if group.text is None else 1)
                    if any(re.match(r"(h1|article|main)\b", step) for step in steps[depth:]):
                        titled.add(prefix)
    return [p for p in chars if p and chars[p] >= MOST_OF_TEXT * chars[None]
            and (p.rpartition("/")[2][0] == "?" or p.rpartition("/")[2][0] == "~" and p in titled)]


def article_path(wrapper: list[Group], excused: list[str]) -> str:
    """The path of the element that holds the article: named as such, or else the smallest with all slots."""
    chars: dict[str, int] = {}
    for group in wrapper:
        for path in group.paths:
            if not is_aside(path, excused):
                steps = path.split("/")
                # Texts that are the same on all pages belong to the template.
                weight = group.chars if group.text is None else 1
                for depth in range(1, len(steps) + 1):
                    prefix = "/".join(steps[:depth])
                    chars[prefix] = chars.get(prefix, 0) + weight
    named = [p for p in chars if re.match(r"(article|main)\b", p.rpartition("/")[2])]
    articles = [p for p in named if p.rpartition("/")[2].startswith("article")]
    if named:
        return max(articles or named, key=lambda p: (chars[p], -len(p)))
    paths = [(g, p.split("/")) for g in wrapper for p in g.paths if not is_aside(p, excused)]
    holders = [steps for g, steps in paths if g.text is None] or [steps for _, steps in paths]
    common = os.path.commonprefix(holders)
    while common and common[-1].split(".")[0] in ENDED_BY_NEXT:
        common.pop()
    return "/".join(common)


def infer_wrapper(pages: list[str]) -> list[Group]:
    wrapper: list[Group] = []
    for number, page in enumerate(pages):
        groups = fold(text_blocks(page))
        wrapper = align(wrapper, groups) if number else groups
    return wrapper


def template_texts(wrapper: list[Group], pages: int) -> list[str]:
    """Texts, with their paths, that are the same on all of several pages: they belong to the host, not to an article."""
    if pages < PAGES_OF_A_TEMPLATE:
        return []
    return [f"{g.paths[0]} {g.text}" for g in wrapper if g.text is not None and not g.optional]


def read_article(page: str, path: str, excused: list[str], template: Sequence[str] = ()) -> str:
    """The blocks below ``path``, one per line; a page without that path is read by a wrapper of its own."""
    blocks = text_blocks(page)
    if template:
        blocks = [(p, t) for p, t in blocks if f"{p} {t}" not in template]

    def below() -> list[str]:
        return [t for p, t in blocks if (p == path or p.startswith(path + "/") or not path) and not is_aside(p, excused)]

    texts = below()
    if not texts and blocks:
        own = fold(blocks)
        excused = excused_elements(own)
        path = article_path(own, excused)
        texts = below()
    return "\n".join(texts)


def extract_main_text(pages: DataFrame, *, page_id: str = "page_id", url: str = "url", markup: str = "html",
                      pages_per_host: int = PAGES_PER_HOST) -> DataFrame:
    """The article of every page: ``page_id, url, text, n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments are left out, and so are blocks that are the
    same on all sampled pages of a host; nothing else is dropped.  Wrappers
    are inferred from up to ``pages_per_host`` pages of a host, chosen by a
    hash of their id.  Pages without a url share one wrapper.  Null and empty
    pages give an empty text.
    """
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url), r"^[^:/?#]+://([^/?#]*)", 1), F.lit("")))
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), host.alias("host"), F.col(markup).alias("html"))
    chosen = store(rows.where("html is not null").groupBy("host", F.pmod(F.xxhash64("page_id"), F.lit(pages_per_host)).alias("draw"))
                   .agg(F.min("page_id").alias("sample")).select(F.col("host").alias("of"), "sample").distinct(), "samples")

    def infer(table: pa.Table) -> pa.Table:
        sample = sorted(set(table.column("html").to_pylist()))[:pages_per_host]
        wrapper = infer_wrapper(sample)
        excused = excused_elements(wrapper)
        return pa.table({"of": table.column("host")[:1], "path": pa.array([article_path(wrapper, excused)], pa.string()),
                         "excused": pa.array([excused], pa.list_(pa.string())),
                         "template": pa.array([template_texts(wrapper, len(sample))], pa.list_(pa.string()))})

    wrappers = store(rows.join(chosen, (F.col("host") == F.col("of")) & (F.col("page_id") == F.col("sample")))
                     .where("html is not null").select("host", "html").groupBy("host")
                     .applyInArrow(infer, "of string, path string, excused array<string>, template array<string>"), "wrappers")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [read_article(page.as_py() or "", path.as_py() or "", excused.as_py() or [], template.as_py() or ())
                     for page, path, excused, template in zip(*batch.columns[2:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    id_type = rows.schema["page_id"].dataType.simpleString()
    return (rows.join(wrappers, F.col("host") == F.col("of"), "left").select("page_id", "url", "html", "path", "excused", "template")
            .mapInArrow(extract, f"page_id {id_type}, url string, text string, n_chars long"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all ``pages``."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
