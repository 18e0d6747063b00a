"""Main text of web pages, with the help of a style tree for each site.

The pages of a host are merged into one tree whose nodes are element paths. The entropy of
what a node shows (its text) and of how it shows it (the tags inside) over the host's pages is
its importance: a branch that looks and reads the same on page after page belongs to the
site, not to the page, and is removed from each of its pages. In an ``article`` or ``main``
element single blocks are judged, by the information in meeting them there; being in such an
element adds to their importance, so only what nearly all pages repeat counts as the site's. It
is removed where it stands before or after all of the page's own blocks: what stands between
them, and headings right before them, are part of the article whatever other pages say. Branches
whose element or name says what they are (menus, footers, adverts, forms, reader comments and
the like) are removed from every page, unless they hold the page's article.

If a page has an article, its text is what remains of that. An article of which less than a
tenth would remain is a copy of others and kept whole, unless the page has more text outside.
Pages with the same text count as one.

Defined results: null or empty html gives empty text; a page without a url belongs to the
host ``''``; broken markup is read like browsers do, as far as it goes; repeated rows give the
same text; an empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editsurge.llm.common import map_arrow
from editsurge.session import materialize

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+)>|<[/!?a-zA-Z][^>]*>?""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_RAW = {t: re.compile(rf"</{t}\s*>", re.I) for t in ("script", "style", "noscript", "template", "textarea", "iframe", "svg", "title")}
#: Elements that end a block of text.
_BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
                    " h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section select summary table tbody td tfoot th"
                    " thead tr ul".split())
_HEADING = re.compile(r"/h[1-6][^/]*$")
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that are never a page's own text.
_FOREIGN = frozenset("aside button dialog footer form head menu nav select".split())
_PLACE = "(?:(?:site|page|main|top|bottom|left|right)-)?"
#: Whole class tokens, ids and roles that say the same: a name alone, with its place, or with the kind of its box.
_FOREIGN_NAME = re.compile(
    _PLACE + "(?:ads?|advert|advertisement|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|menu|nav|navbar|navigation"
    "|newsletter|notice|popup|promo|related|share|sidebar|social|sponsor|sponsored|subscribe)"
    "(?:-(?:area|articles|banner|bar|block|box|buttons?|container|form|icons|inner|links|list|menu|notice|popup|posts|section|signup|slot|thread"
    "|unit|widget|wrap|wrapper))?[-0-9]*")
_HEADER_NAME = re.compile(_PLACE + "(?:header|masthead)")  # of the site; an article's own header is its text
#: How a block stands: the page's own, in an article inside a foreign element, or foreign.
_OWN, _DOUBTFUL, _FOREIGN_TEXT = range(3)


def _is_foreign(tag: str, tokens: list[str], own: int) -> bool:
    return (tag in _FOREIGN or any(map(_FOREIGN_NAME.fullmatch, tokens))
            or not own and (tag == "header" or any(map(_HEADER_NAME.fullmatch, tokens))))


def _settle(found: list[tuple[int, int, tuple]], doubtful: int) -> list[tuple[str, bool, str, str]]:
    """The own blocks; also those of an article in a foreign element, if that is the article of the page.

    It is if the page has no other text, or if it is the only such article, there is none
    elsewhere and it is longer than the rest. Readers' comments and teasers are often articles too.
    """
    sure = [b for standing, _, b in found if standing == _OWN]
    maybe = [b for standing, _, b in found if standing == _DOUBTFUL]
    size = lambda blocks: sum(len(b[2]) for b in blocks)
    other = any(own == 2 for standing, own, _ in found if standing == _OWN)
    if not sure or doubtful == 1 and not other and size(maybe) > size(sure):
        return [b for _, _, b in found]
    return sure


def text_blocks(page: str | None) -> list[tuple[str, bool, str, str]]:
    """The page's own blocks in order: element path (a hash of all but its last element), whether in an article, text, tags inside."""
    page, at, out = page or "", 0, []
    # Tag, path, standing, in main (1) or an article (2), place of the block it is in.
    stack: list[tuple[str, str, int, int, int]] = [("", "", _OWN, 0, 0)]
    opened: Counter[str] = Counter()
    doubtful = 0
    text: list[str] = []
    inner: list[str] = []

    def close() -> None:
        words = " ".join("".join(text).split())
        if words:
            block = stack[stack[-1][4]]
            out.append((block[2], block[3], (block[1], block[3] > 0, words, " ".join(inner))))
        text.clear(), inner.clear()

    def end_elements(depth: int) -> None:
        opened.subtract(s[0] for s in stack[depth:])
        del stack[depth:]

    while at < len(page):
        m = _MARKUP.search(page, at)
        piece = page[at:m.start() if m else len(page)]
        if piece and stack[-1][2] != _FOREIGN_TEXT:
            text.append(html.unescape(piece))
        if not m:
            break
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if tag in _BLOCKS:
            close()
        if m[1]:
            if opened[tag] > 0:
                end_elements(next(k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag))
            continue
        if tag in _RAW:
            end = _RAW[tag].search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in _VOID:
            text.append(" " if tag == "br" else "")
            continue
        if tag == "body":
            end_elements(1)
        if tag in ("p", "li") and stack[stack[-1][4]][0] == tag:  # a new one ends the open one
            end_elements(stack[-1][4])
        _, path, standing, own, block = stack[-1]
        tokens = [re.sub("[-_]+", "-", w) for found in _NAMES.findall(m[3] or "") for w in "".join(found).lower().split()]
        names = {w for token in tokens for w in re.split(r"[^a-z]+", token) if w}
        level = {"main": 1, "article": 2}.get(tag, 0)
        if level:
            if standing == _FOREIGN_TEXT and own < level:
                standing = _DOUBTFUL
                doubtful += 1
            own = max(own, level)
        elif tag not in ("html", "body") and _is_foreign(tag, tokens, own):
            standing = _FOREIGN_TEXT
        if tag in _BLOCKS:
            path = f"{_node(path):x}/{'.'.join([tag, *sorted(names)])}"  # as long for any depth
            block = len(stack)
        else:
            inner.append(tag)
        stack.append((tag, path, standing, own, block))
        opened[tag] += 1
    close()
    return _settle(out, doubtful)


def _host(url: str):
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]+)", 1))


def _node(path: str, text: str = "") -> int:
    """Key of a path, or of a block of text at it."""
    return xxhash.xxh64_intdigest(f"{path}\n{text}".encode("utf-8", "surrogatepass")) >> 1


def site_branches(pages: DataFrame, url: str = "url", page: str = "html", least_pages: int = 5, importance: float = 0.3,
                  article: float = 0.25) -> DataFrame:
    """What repeats from page to page: ``host``, ``nodes`` (keys of paths, and of single blocks in articles).

    ``article``: what being in an article adds to the importance of a block.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for host, source in zip(b.column(0).to_pylist(), b.column(1)):
                found = text_blocks(source.as_py())
                whole = _node("", "\n".join(b[2] for b in found))
                nodes: dict[str, tuple] = {}
                for path, own, text, tags in found:
                    shown = nodes.setdefault(path, (own, [], []))
                    shown[1].append(text), shown[2].append(tags)
                rows += [(host, whole, _node(path), own, _node("", "\n".join(texts)), _node("", "\n".join(tags)),
                          list({_node(path, t) for t in texts}) if own else []) for path, (own, texts, tags) in nodes.items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 7, types)],
                                             ["host", "page", "node", "own", "content", "style", "blocks"])

    types = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
    seen = materialize(map_arrow(pages, run, "host string, page bigint, node bigint, own boolean, content bigint, style bigint, blocks array<bigint>",
                                 _host(url).alias("host"), page), "site-nodes")
    place = ["host", "node", "own"]
    once = materialize(seen.groupBy(*place, "page").agg(F.min("content").alias("content"), F.min("style").alias("style")), "site-pages")
    entropy = []
    for shown in ("content", "style"):  # of the shares of pages that show the same, over that of as many different pages
        n = F.sum("n")
        entropy.append(once.groupBy(*place, shown).agg(F.count("*").alias("n")).groupBy(*place).agg(
            n.alias("pages"), ((F.log(n) - F.sum(F.col("n") * F.log("n")) / n) / F.log(F.greatest(n, F.lit(2)))).alias(shown)))
    often = F.col("pages") >= least_pages
    branches = (entropy[0].join(entropy[1].drop("pages"), place)
                .where(often & ~F.col("own") & (F.greatest("content", "style") < importance)).select("host", "node"))
    met = (seen.select(*place, "page", F.explode("blocks").alias("block")).distinct()
           .groupBy(*place, "block").agg(F.count("*").alias("n")).where(F.col("n") > 1))
    blocks = (met.join(entropy[0].where(often), place)
              .where(F.log(F.col("pages") / F.col("n")) / F.log("pages") + article < importance).select("host", F.col("block").alias("node")))
    return materialize(branches.unionByName(blocks).groupBy("host").agg(F.collect_set("node").alias("nodes")), "site-branches")


def _without_site_blocks(blocks: list[tuple[str, str]], low: frozenset[int]) -> list[str]:
    """Texts of an article's blocks (path, text) from its first own one, with the headings right before it, to its last."""
    own = [k for k, (path, text) in enumerate(blocks) if _node(path, text) not in low]
    if not own:
        return []
    first = own[0]
    while first and _HEADING.search(blocks[first - 1][0]):
        first -= 1
    return [text for _, text in blocks[first:own[-1] + 1]]


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url: str = "url", page: str = "html", **options) -> DataFrame:
    """``id``, ``url`` and ``text`` of every page: its blocks, one to a line."""
    branches = site_branches(pages, url, page, **options)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = []
            for source, site in zip(b.column(2), b.column(3).to_pylist()):
                blocks, low = text_blocks(source.as_py()), frozenset(site or ())
                article = [(path, text) for path, own, text, _ in blocks if own]
                whole = [text for _, text in article]
                kept = _without_site_blocks(article, low) if low else whole
                if 10 * sum(map(len, kept)) <= sum(map(len, whole)):
                    rest = [text for path, own, text, _ in blocks if not own and _node(path) not in low]
                    kept = max(whole, rest, key=lambda texts: sum(map(len, texts)))
                texts.append("\n".join(kept))
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(texts, pa.string())], ["id", "url", "text"])

    rows = pages.select(F.col(id_col).alias("id"), F.col(url).alias("url"), F.col(page).alias("html"), _host(url).alias("host"))
    return map_arrow(rows.join(branches, "host", "left"), run, f"id {pages.schema[id_col].dataType.simpleString()}, url string, text string",
                     "id", "url", "html", "nodes")
