"""Extract the main text of web pages, with the help of what pages of the same host have in common."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.callers import columns_aside
from scorebook.llm.hosttrust import with_host
from scorebook.llm.wordarrays import blocks

#: Pages that a branch of a host's tree needs before its entropy counts, and the least entropy (0 to 1) of content.
PAGES, IMPORTANCE = 5, 0.3

#: Parts that each host's pages are dealt into, so that a large host does not end up in one task.
PARTS = 64

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?][^>]*>""", re.S)
_NAMES = re.compile(r"""\b(class|id|role|style|aria-hidden)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)|\bhidden\b""", re.I)

#: Elements whose content is no markup, and no text of the page.
_RAW = {"script", "style", "noscript", "template", "iframe", "textarea", "svg", "object", "title"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q",
           "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}

#: Elements, roles and words of class or id that mark what surrounds an article.
_FURNITURE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"}
_FURNITURE_WORDS = {
    "ad", "ads", "adv", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "overlay", "popup", "promo", "related", "replies", "search", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar"}
_MAIN = {"article", "main"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

#: First words of classes that tell what an element has beside it, not what it is.
_BESIDE = {"has", "no", "with", "without"}


def _names_furniture(name: str, classes: list[str], ids: list[str], inside: bool) -> bool:
    """Whether class, id or role mark an element as furniture: by any of their words, inside an article only as a whole."""
    if inside:
        return not _FURNITURE_WORDS.isdisjoint(classes if name in _HEADINGS else classes + ids)
    words = (re.split(r"[^a-z0-9]+", value) for value in classes + ids)
    return any(w[0] not in _BESIDE and not _FURNITURE_WORDS.isdisjoint(w) for w in words)


def text_blocks(html: str) -> list[tuple[str, bool, str]]:
    """Blocks of a page in order: path of elements, whether inside an article, and text with single spaces.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and comments are left out, but no element that holds the page's
    longest article. Unclosed elements end where HTML ends them.
    """
    # An element has its name, path, the furniture it is in (by number), whether it is in an article, and its number.
    found, held, stack, at, count = [], [], [("", "", frozenset(), False, 0)], 0, 0
    articles: dict[int, list] = {}  # by number: length of text, and numbers of the elements around it

    def hold(text: str) -> None:
        held.append((stack[-1][2], text))
        if stack[-1][3]:
            for element in stack:
                if element[4] in articles:
                    articles[element[4]][0] += len(text)

    def flush() -> None:
        if held:
            found.append((stack[-1][1], stack[-1][3], held.copy()))
        held.clear()

    def close(index: int) -> None:
        if any(e[0] not in _INLINE for e in stack[index:]):
            flush()
        del stack[index:]

    def innermost(names: set[str], within: set[str]) -> int | None:
        for k in range(len(stack) - 1, 0, -1):
            if stack[k][0] in names:
                return k
            if stack[k][0] in within:
                return None
        return None

    while token := _TOKEN.search(html, at):
        if token.start() > at:
            hold(unescape(html[at:token.start()]))
        at, (end, name, rest) = token.end(), token.groups()
        name = (name or "").lower()
        if not name:
            continue
        if end:
            if (k := innermost({name}, set() if name in _INLINE or name in _MAIN else {"table"} - {name})) is not None:
                close(k)
            continue
        if name in _RAW:
            close_at = re.compile(rf"</{name}\s*>", re.I).search(html, at)
            at = close_at.end() if close_at else len(html)
            continue
        if name == "br":
            hold(" ")
        if name in _VOID:
            if name == "hr":
                flush()
            continue
        if name not in _INLINE:
            implied = {"li": ({"li"}, {"ul", "ol"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"}), "tr": ({"tr"}, {"table"}),
                       "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"})}.get(name, ({"p"}, {"button", "table"}))
            if (k := innermost(*implied)) is not None:
                close(k)
            flush()
        names, classes, ids, hidden = set(), [], [], False
        for attribute in _NAMES.finditer(rest) if rest else ():
            key, value = (attribute[1] or "hidden").lower(), (attribute[2] or "").strip("\"'").lower()
            hidden |= key == "hidden" or key == "aria-hidden" and value == "true" or key == "style" and "display:none" in value.replace(" ", "")
            if key in ("class", "id", "role"):
                names |= {*re.split(r"[^a-z0-9]+", value)}
                (ids if key == "id" else classes).extend(value.split())
        _, path, within, inside, _ = stack[-1]
        count += 1
        comment = bool(names & {"comment", "comments"})
        structural = name in _MAIN and not comment or name in ("html", "body")
        furniture = hidden or name in (_FURNITURE - {"aside", "footer"} if inside else _FURNITURE)
        furniture |= not structural and _names_furniture(name, classes, ids, inside)
        furniture |= not inside and (name == "header" or "header" in names and not structural)
        if name not in _INLINE:
            path = f"{path}/{name}" + "".join(f".{n}" for n in sorted(names - {""}))
        if name in _MAIN and not comment:
            articles[count] = [0, {e[4] for e in stack}]
        stack.append((name, path, within | {count} if furniture else within, inside or name in _MAIN, count))
    hold(unescape(html[at:]))
    flush()
    around = max(articles.values(), key=lambda a: a[0])[1] if articles else set()
    texts = ((path, inside, " ".join("".join(text for within, text in parts if within <= around).split())) for path, inside, parts in found)
    return [block for block in texts if block[2]]


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "big", signed=True)


def unimportant_branches(pages: DataFrame) -> DataFrame:
    """Branches of each host's merged tree that say the same on most pages: ``host``, ``branches``.

    The pages' trees are merged by path; a branch's importance is the entropy
    of its texts over the host's pages, from 0 (always the same) to 1 (always
    another). A single text that stands in one place on more than half of the
    pages is a branch of its own, written as path, space and digest. Pages
    with the same article, or the same text if they have none, count as one:
    an article that stands on several pages is still one.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in blocks(b, "html")):
            rows = []
            for host, html in zip(part.column("host").to_pylist(), part.column("html").to_pylist()):
                if found := text_blocks(html or ""):
                    page = _digest("\n".join([text for _, inside, text in found if inside] or [text for _, _, text in found]))
                    rows += {(host, path, _digest(text), page) for path, _, text in found} | {(host, "", page, page)}
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(kinds)], schema=kinds)

    kinds = pa.schema([("host", pa.string()), ("path", pa.string()), ("content", pa.int64()), ("page", pa.int64())])
    seen = (pages.select("host", "html").mapInArrow(convert, "host string, path string, content long, page long")
            .groupBy("host", "path", "content").agg(F.count_distinct("page").alias("n")))
    entropy = F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")
    often = F.collect_list(F.when(F.col("n") >= PAGES, F.struct("n", "content")))
    branches = seen.groupBy("host", "path").agg(F.sum("n").alias("pages"),
                                                (entropy / F.log(F.greatest(F.sum("n"), F.lit(2)))).alias("importance"), often.alias("often"))
    total = branches.where("path = ''").select("host", F.col("pages").alias("total"))
    same = (F.col("pages") >= PAGES) & (F.col("importance") < IMPORTANCE)
    texts = F.transform(F.filter("often", lambda x: x["n"] * 2 > F.col("total")), lambda x: F.concat_ws(" ", "path", x["content"].cast("string")))
    return (branches.where(f"path != '' and (pages >= {PAGES})").where(same | (F.size("often") > 0)).join(total, "host")
            .select("host", F.explode(F.when(same, F.array("path")).otherwise(texts)).alias("branch"))
            .groupBy("host").agg(F.collect_set("branch").alias("branches")))


@columns_aside("url", "html")
def extract_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the page's main text; other columns stay.

    All blocks stay that neither their elements' names mark as furniture nor
    the host's tree finds unimportant, inside an article or not. Blocks come
    in page order on lines of their own. A null or empty html, or one without
    text, gives an empty text.
    """
    placed = with_host(pages).drop("path")
    branches = unimportant_branches(placed).withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    dealt = placed.withColumn("_part", F.pmod(F.hash("url", "html"), F.lit(PARTS)))
    joined = dealt.join(branches, ["host", "_part"], "left").select(*pages.columns, "branches")
    schema = pages.drop("html").withColumn("text", F.lit("")).schema

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in blocks(b, "html")):
            texts = []
            for html, branches in zip(part.column("html").to_pylist(), part.column("branches").to_pylist()):
                found, known = text_blocks(html or ""), set(branches or ())
                texts.append("\n".join(text for path, _, text in found
                                       if not known or path not in known and f"{path} {_digest(text)}" not in known))
            rest = part.drop_columns(["html", "branches"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(texts, pa.string())], schema.names)

    return joined.mapInArrow(convert, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
