"""Main text of web pages by wrappers that are inferred for every template of a host.

A page's tags are read as a stream, in which equal elements beside each other fold into a repeated group. The
streams of a host's pages are aligned one after the other: what only some have becomes an optional group, what
occurs a varying number of times a repeated one. Text that all pages share stays as it is, and text that differs
becomes a slot. The result is a regular expression without alternatives, the template's wrapper.

Menus, headers, footers, sidebars, notices, adverts, forms and reader comments are told by their elements and class
names and never count. The main text is that of the article, where one is marked. Elsewhere it is that of all
containers with a slot: what a template repeats on every page is not its pages' text. If no text differs, as on
a host with one page, containers with paragraphs or headings are taken, or all if there are none.

Pages with an article form one template of their host; others belong together if the same container holds most of
their text. A null or empty page has no text. Pages without a host in their address are treated as those of one
host. Every task aligns its own pages first, so a host may hold any share of all pages.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from loanlake.llm.staging import staged

#: Comments, declarations and tags. A quote opens a value only after an equals sign. Tags that never end reach to the end of
#: the page, as in browsers.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"""
                   r"""|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+"[^"]*"|=\s*+'[^']*'|[^>])*+)(?:>|\Z)""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript template iframe svg object".split())
#: Of these, elements that swallow the rest of the page if they never end.
ENDLESS = frozenset("script style textarea title".split())
#: Elements that end a block of text but don't contain other blocks.
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre figcaption caption summary tr address legend option hr".split())
#: Elements that hold blocks.
CONTAINERS = frozenset("body main article section div nav header footer aside form ul ol dl table thead tbody tfoot "
                       "blockquote figure details dialog menu fieldset select button label center".split())
ARTICLE = frozenset("article main".split())
#: Containers that are part of the text around them.
CONTENT = frozenset("ul ol dl blockquote figure details".split())
#: Elements, and names in class, id or role, that mark what surrounds an article.
AROUND = frozenset("nav footer aside form dialog menu select button fieldset label "
                   "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
                   "cookie cookies disqus gdpr masthead modal navbar navigation newsletter notice popup promo promotion related "
                   "replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Words that may stand beside those in a name: `site-footer`, `related-posts`. Others can turn its meaning, as in `no-sidebar`.
BESIDE = frozenset("area bar block box button buttons container form group icons inner item items link links list menu "
                   "message outer overlay panel post posts primary secondary section signup site wrap wrapper".split())
#: Leaves of running text.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 pre".split())
#: Open containers of a page; deeper ones count as part of the last, as in browsers.
NESTING = 200
PARTS = 64
#: Wrappers that a task holds at a time.
WRAPPERS_PER_TASK = 10_000
#: In place of a text's checksum: the text differs between pages.
SLOT = -1

BLOCKS = StructType().add("template", StringType()).add("blocks", ArrayType(
    StructType().add("path", StringType()).add("content", StringType())))


def names_surroundings(name: str) -> bool:
    """Whether a whole class name, id or role says that an element surrounds the article."""
    words = {word for word in re.split(r"[^a-z]+", name) if word}
    return bool(words & AROUND) and words <= AROUND | BESIDE


def label(name: str, attributes: str) -> str:
    """An element's name, marked if it surrounds the article: `nav!`, `div!`. The page's body and the article
    itself never do, whatever their class."""
    if name == "body" or name in ARTICLE:
        return name
    names = " ".join("".join(m) for m in NAMES.findall(attributes)).lower().split() if attributes else ()
    return f"{name}!" if name in AROUND or any(map(names_surroundings, names)) else name


@lru_cache(maxsize=4096)
def element(name: str, attributes: str) -> str:
    """An element's label with its class names and id, without digits: `div.content`. Marked ones go without."""
    found = label(name, attributes)
    if not attributes or found.endswith("!") or name == "body" or name in ARTICLE:
        return found
    names = {re.sub(r"[^a-z_-]", "", word) for m in NAMES.findall(attributes) for word in "".join(m).lower().split()}
    return ".".join([name, *sorted(names - {""})])


def tag_of(element: str) -> str:
    return element.partition(".")[0].rstrip("!")


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], str, str]]:
    """The page as a stream: (open containers, leaf, text) for every block of text, and the same with an
    empty text when a container closes."""
    opened: list[str] = []
    leaf, text, at, length, too_deep, endless = "", [], 0, len(page), 0, set()
    while at < length:
        token = TOKEN.search(page, at)
        text.append(page[at:token.start() if token else length])
        if not token:
            break
        at = token.end()
        name = (token[2] or "").lower()
        if name in RAW:
            if not token[1] and name not in endless and not (name == "svg" and token[3].endswith("/")):
                end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, at)
                if end:
                    at = end.end()
                elif name in ENDLESS:
                    break
                else:
                    endless.add(name)
        elif name in LEAVES or name in CONTAINERS:
            content = " ".join(html.unescape("".join(text)).split())
            if content:
                yield tuple(opened), leaf, content
            text, leaf = [], "" if token[1] or name in CONTAINERS else name
            if name not in CONTAINERS:
                continue
            if not token[1]:
                if len(opened) < NESTING:
                    opened.append(element(name, token[3]))
                else:
                    too_deep += 1
            elif too_deep:
                too_deep -= 1
            elif name in map(tag_of, opened):
                closed = ""
                while closed != name:
                    yield tuple(opened), "", ""
                    closed = tag_of(opened.pop())
        elif name in ("br", "td", "th"):
            text.append(" ")
    content = " ".join(html.unescape("".join(text)).split())
    if content:
        yield tuple(opened), leaf, content


def slot_path(containers: Iterable[str], leaf: str) -> str:
    return "/".join([*containers, f"#{leaf}"])


def compared(text: int, other: int) -> int:
    """The checksum that two pages have in one place."""
    return text if text == other else SLOT


def joined(text: int, following: int) -> int:
    """The checksum of two texts of one page."""
    return SLOT if SLOT in (text, following) else zlib.crc32(b"%d %d" % (text, following))


def folded(items: list) -> list:
    """Items [name, children, optional, repeated, text] with those of one name joined into a repeated one."""
    found: dict[str, list] = {}
    for item in items:
        before = found.get(item[0])
        found[item[0]] = item if before is None else [
            item[0], aligned(before[1], item[1], joined), before[2] and item[2], True, joined(before[4], item[4])]
    return list(found.values())


def aligned(wrapper: list, stream: list, both: Callable[[int, int], int] = compared) -> list:
    """Both sequences in one: what only one of them has becomes optional, and text that differs a slot."""
    names, others = [x[0] for x in wrapper], [x[0] for x in stream]
    matches = [("equal", 0, len(names), 0, len(names))] if names == others else \
        SequenceMatcher(None, names, others, autojunk=False).get_opcodes()
    result: list = []
    for kind, a, b, c, d in matches:
        if kind == "equal":
            result += [[x[0], aligned(x[1], y[1], both) if x[1] or y[1] else [], x[2] or y[2], x[3] or y[3], both(x[4], y[4])]
                       for x, y in zip(wrapper[a:b], stream[c:d])]
        else:
            result += [[x[0], x[1], True, x[3], x[4]] for x in wrapper[a:b] + stream[c:d]]
    return result if names == others else folded(result)


def page_stream(page: str) -> tuple[list, str]:
    """The folded stream of a page, and the template it belongs to."""
    root: list = []
    levels, names, characters = [root], [], Counter()

    def close() -> None:
        children = levels.pop()
        levels[-1].append([names.pop(), folded(children), False, False, 0])

    for containers, leaf, content in blocks(page):
        for name in containers[len(names):]:
            levels.append([])
            names.append(name)
        if content:
            characters[slot_path(containers, leaf)] += len(content)
            levels[-1].append([f"#{leaf}", [], False, False, zlib.crc32(content.encode("utf-8", "replace"))])
        else:
            close()
    while names:
        close()
    return folded(root), template_of(characters)


def wrapper_text(items: list) -> str:
    """A wrapper as a regular expression over tags and texts; `#p=` stands for a text that all pages share."""
    mark = {(False, False): "", (True, False): "?", (False, True): "+", (True, True): "*"}
    return " ".join((f"{name}({wrapper_text(children)})" if children else name + "=" * (text != SLOT)) + mark[optional, repeated]
                    for name, children, optional, repeated, text in items)


def wrapper_texts(items: list, above: tuple[str, ...] = ()) -> Iterator[tuple[str, bool]]:
    """Path of every text of a wrapper, and whether it is a slot."""
    for name, children, _, _, text in items:
        if name.startswith("#"):
            yield "/".join([*above, name]), text == SLOT
        else:
            yield from wrapper_texts(children, (*above, name))


def holder(path: str) -> str:
    """The container that a text belongs to."""
    containers = path.split("/")[:-1]
    while containers and tag_of(containers[-1]) in CONTENT:
        containers.pop()
    return "/".join(containers)


def in_article(path: str) -> bool:
    return not ARTICLE.isdisjoint(path.split("/"))


def can_be_main(path: str) -> bool:
    return "!" not in path and "header" not in map(tag_of, path.split("/"))


def template_of(characters: dict[str, int]) -> str:
    """The container that holds most of a page's text; `article` if one is marked."""
    if any("!" not in path and in_article(path) for path in characters):
        return "article"
    held = Counter()
    for path, n in characters.items():
        if can_be_main(path):
            held[holder(path)] += n
    return min(held, key=lambda path: (-held[path], path), default="")


def main_texts(wrapper: list) -> list[str]:
    """Paths of the wrapper's texts that make up the main text."""
    texts = list(wrapper_texts(wrapper))
    article = [path for path, _ in texts if "!" not in path and in_article(path)]
    if article:
        return article
    texts = [(path, is_slot) for path, is_slot in texts if can_be_main(path)]
    chosen = ({holder(path) for path, is_slot in texts if is_slot}
              or {holder(path) for path, _ in texts if path.rpartition("#")[2] in PROSE} or {holder(path) for path, _ in texts})
    around = tuple(f"{path}/" for path in chosen if path not in ("", "body"))
    return [path for path, _ in texts if holder(path) in chosen or path.startswith(around)]


WRAPPERS = "host string, template string, part int, wrapper string"


def partial_wrappers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Wrappers of the pages of one task (host, page) by host and template."""
    task = TaskContext.get().partitionId()
    found: dict[tuple[str, str], list] = {}

    def rows() -> pd.DataFrame:
        made = [(*key, task % PARTS, json.dumps(wrapper)) for key, wrapper in found.items()]
        found.clear()
        return pd.DataFrame(made, columns=["host", "template", "part", "wrapper"])

    for batch in batches:
        for host, page in zip(batch["host"], batch["page"]):
            stream, template = page_stream(page)
            before = found.get((host, template))
            found[host, template] = stream if before is None else aligned(before, stream)
            if len(found) == WRAPPERS_PER_TASK:
                yield rows()
    yield rows()


@F.pandas_udf(StringType())
def joined_wrapper(groups: pd.Series) -> pd.Series:
    """One wrapper for each group of wrappers."""
    result = []
    for shapes in groups:
        wrapper, *others = map(json.loads, sorted(shapes))
        for other in others:
            wrapper = aligned(wrapper, other)
        result.append(json.dumps(wrapper))
    return pd.Series(result)


@F.pandas_udf(StructType().add("wrapper", StringType()).add("main_texts", ArrayType(StringType())))
def described_wrapper(wrappers: pd.Series) -> pd.DataFrame:
    loaded = [json.loads(wrapper) for wrapper in wrappers]
    return pd.DataFrame({"wrapper": map(wrapper_text, loaded), "main_texts": map(main_texts, loaded)})


@F.pandas_udf(BLOCKS)
def page_blocks(pages: pd.Series) -> pd.DataFrame:
    """The template of each page, and its blocks of text outside of what surrounds an article."""
    rows = []
    for page in pages:
        found, characters = [], Counter()
        for containers, leaf, content in blocks(page or ""):
            path = slot_path(containers, leaf)
            if content and "!" not in path:
                found.append({"path": path, "content": content})
                characters[path] += len(content)
        rows.append((template_of(characters), found))
    return pd.DataFrame(rows, columns=["template", "blocks"])


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def host_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """host, template, wrapper (a regular expression as text) and main_texts (paths of the texts that are main text)."""
    rows = pages.where(F.length(html_col) > 0).select(host_of(F.col(url_col)).alias("host"), F.col(html_col).alias("page"))
    wrappers = rows.mapInPandas(partial_wrappers, WRAPPERS)
    for keys in (["host", "template", "part"], ["host", "template"]):
        wrappers = wrappers.groupBy(*keys).agg(F.collect_list("wrapper").alias("wrappers")).select(
            *keys, joined_wrapper("wrappers").alias("wrapper"))
    return wrappers.select("host", "template", described_wrapper("wrapper").alias("w")).select("host", "template", "w.*")


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The pages with one more column, main_text: blocks of the main text, joined by line feeds.

    It replaces a column of that name.
    """
    wrappers = staged(host_wrappers(pages, url_col, html_col).select("host", "template", "main_texts"), "wrappers")
    read = pages.select(F.struct(*pages.columns).alias("page"), host_of(F.col(url_col)).alias("host"), page_blocks(html_col).alias("found")).select(
        "page", "host", "found.*")
    main = F.filter("blocks", lambda block: F.array_contains("main_texts", block["path"]))
    text = F.coalesce(F.array_join(F.transform(main, lambda block: block["content"]), "\n"), F.lit(""))
    return read.join(wrappers, ["host", "template"], "left").select("page", text.alias("text")).select(
        *[F.col("page")[c].alias(c) for c in pages.columns if c != "main_text"], F.col("text").alias("main_text"))
