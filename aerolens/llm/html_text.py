"""Extract the main text of web pages with the help of their site's style tree.

Pages of one host share a layout.  Merging their element trees gives a style tree: a
node stands for all elements with the same path of tags and classes.  Two entropies
say how much a node matters: that of its text over the pages (content) and that of
its sequence of children (presentation).  A cookie notice has the same text and the
same children everywhere, an article has neither.  Branches in which no node reaches
a least importance are removed from every page of the host.  Copies of a page count once,
and nothing is removed from a marked article or main part.

Elements whose tag, role or class names them as menus, footers, adverts, comments and
the like are removed on every page, so that hosts with few pages are cleaned as well.
Where a page marks its article or main part, only that part counts, with the title and
lead before it if it has no title of its own.  An element around the main part is not
removed for its name or for being a form.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm.store import RunFolder
from aerolens.sources.tables import table_path

#: Nodes found on fewer pages of a host are not judged by entropy.
LEAST_PAGES = 20
LEAST_IMPORTANCE = 0.15

#: A comment, an element whose content is no markup, a declaration, or a tag.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|iframe|noframes|xmp)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']+|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*+)(?:>|\Z)""",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that only format running text and may be left open; they are no nodes.
INLINE = frozenset("a abbr b bdi bdo big cite code data dfn em font i ins kbd mark q s samp small strong sub sup time tt u var".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: An opening tag closes these elements if they are the innermost open ones.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("td", "th", "tr"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}

NOISE_TAGS = frozenset("nav footer aside button select head noscript template svg canvas object video audio dialog menu".split())
NOISE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar form".split())
NOISE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
    "newsletter subscribe subscription popup modal overlay paywall sidebar side menu nav navbar navigation breadcrumb breadcrumbs "
    "pagination pager footer masthead comment comments commentlist disqus respond replies reply related recommended "
    "share sharing social widget login signup search toolbar skip".split()
)
#: Words that may follow such a name without changing what it says: ``comment-list``, but not ``side-effects``.
PLAIN_NAMES = frozenset(
    "area articles bar block body bottom box button buttons col column container content form frame group head icon icons inner "
    "item items label left links list main message news outer panel posts right row section slot stories text title top unit wrap wrapper".split()
)
REPLY_NAMES = frozenset("comment comments commentlist disqus respond replies reply".split())
#: Class names that tell what a layout has or which state it is in, not what the element is.
LAYOUT_NAME = re.compile(r"(?<![^\s_-])(?:has|have|with|without|no)[_-]\S*|\S*[_-](?:open|closed|enabled|disabled)(?!\S)")
#: Numbers in class names that stand for single pages.  Short ones else tell columns and the like apart.
PAGE_NUMBER = re.compile(r"\d{3,}|(?:(?<=post-)|(?<=page-)|(?<=node-)|(?<=postid-)|(?<=page-id-))\d+")
CONTENT_TAGS = frozenset(("article", "main"))


@dataclass(eq=False)
class Node:
    """An open element: its place in the style tree and what it means for its text."""

    tag: str
    #: A hash for each element from the outermost to this one, made of the tags and classes down to it.
    path: tuple[int, ...]
    parent: Node | None = None
    #: Is or lies in a marked article or main part; is itself the main part.
    content: bool = False
    main: bool = False
    #: Is or lies in noise whatever it encloses; has a noise name or is a form; is or lies among replies.
    certain: bool = False
    suspect: bool = False
    replies: bool = False
    #: How many suspect elements it is or lies in.
    layers: int = 0

    @property
    def noise(self) -> bool:
        return self.certain or self.layers > 0


def named(names: str, meant: frozenset[str]) -> bool:
    """Whether a class name ends in one of the words meant, plain words and numbers after it aside."""
    for name in names.split():
        for word in reversed(re.split(r"[_-]+", name)):
            if word in meant:
                return True
            if word not in PLAIN_NAMES and not word[:1].isdigit() and word:
                break
    return False


def _open(tag: str, attributes: str, parent: Node) -> Node:
    names, main, replies = "", tag == "main", False
    certain, suspect = tag in NOISE_TAGS, tag == "form"
    if attributes and not attributes.isspace():
        found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
        names = " ".join(found.get("class", "").split())
        role = found.get("role", "").lower()
        hidden = "hidden" in found or found.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", found.get("style", ""))
        certain = certain or role in NOISE_ROLES or bool(hidden)
        main = main or role == "main"
        if tag not in ("html", "body"):
            given = LAYOUT_NAME.sub("", f"{names} {found.get('id', '')}".lower())
            suspect = suspect or named(given, NOISE_NAMES)
            replies = named(given, REPLY_NAMES)
    if tag == "header" and not parent.content:  # an article's own header holds its title
        certain = True
    above = parent.path[-1] + (1 << 63) if parent.path else 0
    path = (*parent.path, xxhash.xxh64_intdigest(f"{tag}.{PAGE_NUMBER.sub('', names)}", above) - (1 << 63))
    content = parent.content or main or tag in CONTENT_TAGS
    return Node(tag, path, parent, content, main, parent.certain or certain, suspect, parent.replies or replies)


def _walk(page: str, nodes: list[Node]) -> Iterator[tuple[str, Node, str]]:
    """The events of ``walk``; adds all elements to ``nodes``, which holds the root."""
    stack, at = nodes[:1], 0
    for found in MARKUP.finditer(page):
        if found.start() > at:
            yield "text", stack[-1], page[at : found.start()]
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            yield "block", stack[-1], ""
        elif tag in ("br", "td", "th"):
            yield "text", stack[-1], " "
        if tag in VOID or tag in INLINE:
            continue
        if found[2]:
            if any(n.tag == tag for n in stack[1:]):
                while stack.pop().tag != tag:
                    pass
            continue
        while stack[-1].tag in CLOSES.get(tag, ()) or (stack[-1].tag == "p" and tag in BLOCKS):
            stack.pop()
        yield "open", stack[-1], tag
        stack.append(_open(tag, found[4], stack[-1]))
        nodes.append(stack[-1])
    if at < len(page):
        yield "text", stack[-1], page[at:]


def _enclosed_main_part(events: list[tuple[str, Node, str]], nodes: list[Node]) -> Node | None:
    """The page's main part if it lies in suspect elements, which then are no noise.

    That is a marked main part, else the article or form with more text than all that
    lies outside noise.  Replies are articles too, so they count only on a page without other text.
    """
    parts = [n for n in nodes if n.layers and not n.certain and (n.content or n.tag == "form")]
    main = next((n for n in parts if n.main), None)
    if main or not parts:
        return main
    sizes = dict.fromkeys(map(id, parts), 0)
    outside = 0
    for event, node, value in events:
        if event != "text" or node.certain or value.isspace():
            continue
        if not node.layers:
            if node.content:
                return None
            outside += len(value)
        inner = node
        while inner and inner.layers == node.layers > 0:
            if id(inner) in sizes:
                sizes[id(inner)] += len(value)
            inner = inner.parent
    best = max(parts, key=lambda n: (sizes[id(n)] > 0 and not n.replies, sizes[id(n)]))
    return best if sizes[id(best)] > outside and not (best.replies and outside) else None


def walk(page: str) -> list[tuple[str, Node, str]]:
    """The page as events: ("text", node, text), ("open", parent, tag) and ("block", node, "")."""
    nodes = [Node("", ())]
    events = list(_walk(page, nodes))
    while True:
        for node in nodes[1:]:
            node.layers = node.parent.layers + node.suspect
        inner = _enclosed_main_part(events, nodes)
        if not inner:
            return events
        while inner:
            inner.suspect = False
            inner = inner.parent


def page_nodes(page: str) -> dict[tuple[int, ...], tuple[int, int]]:
    """For every style node of a page outside plain noise: hashes of its text and of its children."""
    texts: dict[tuple[int, ...], list[str]] = {}
    children: dict[tuple[int, ...], list[str]] = {}
    for event, node, value in walk(page):
        if node.noise or event == "block":
            continue
        if event == "open":
            children.setdefault(node.path, []).append(value)
        elif not value.isspace():
            texts.setdefault(node.path, []).append(value)

    def digest(parts: list[str] | None) -> int:
        return xxhash.xxh64_intdigest("\x1f".join(parts or [])) - (1 << 63)

    return {path: (digest(texts.get(path)), digest(children.get(path))) for path in {*texts, *children} if path}


def main_text(page: str, removed: frozenset[int] = frozenset()) -> str:
    """The text blocks of a page outside noise and removed branches, joined by empty lines."""
    blocks: list[str] = []
    marked: list[str] = []
    lead: list[str] = []  # from the last title before the marked part
    parts: list[str] = []
    content = title = titled = False

    def flush() -> None:
        nonlocal title, titled, lead
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(text)
            if content:
                marked.append(text)
                titled = titled or title
            elif not marked and (title or lead):
                lead = [text] if title else [*lead, text]
        parts.clear()
        title = False

    for event, node, value in walk(page):
        if event == "block" or node.content != content:
            flush()
            content = node.content
        if event == "text" and not node.noise and (node.content or removed.isdisjoint(node.path)):
            parts.append(value)
            title = title or node.tag == "h1"
    flush()
    if marked and not titled:
        marked = lead + marked
    return "\n\n".join(marked or blocks)


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))


def unimportant_branches(
    pages: DataFrame, least_pages: int = LEAST_PAGES, least_importance: float = LEAST_IMPORTANCE
) -> DataFrame:
    """Per ``host``, the hashes of branches without any important node (``removed``).

    The importance of a node is the larger entropy of its texts and of its children
    over the different pages that have it, as a share of the entropy of all being different.
    """
    kind = pa.list_(pa.struct({"path": pa.list_(pa.int64()), "text": pa.int64(), "style": pa.int64()}.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [p.as_py() or "" for p in batch.column("html")]
            digests = [xxhash.xxh64_intdigest(p) - (1 << 63) for p in pages]
            nodes = [[{"path": p, "text": t, "style": s} for p, (t, s) in page_nodes(page).items()] for page in pages]
            columns = [batch.column("host"), pa.array(digests, pa.int64()), pa.array(nodes, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["host", "digest", "nodes"])

    nodes = (
        pages.select(host_of(F.col("url")).alias("host"), F.col("html").cast("string").alias("html"))
        .where("host <> ''")
        .mapInArrow(run, "host string, digest long, nodes array<struct<path array<long>, text long, style long>>")
        .groupBy("host", "digest")
        .agg(F.first("nodes").alias("nodes"))
        .select("host", F.inline("nodes"))
    )
    each = nodes.select("host", "path", F.posexplode(F.array("text", "style")).alias("kind", "value"))
    counts = each.groupBy("host", "path", "kind", "value").count()
    entropy = F.log(F.sum("count")) - F.sum(F.col("count") * F.log("count")) / F.sum("count")
    kinds = counts.groupBy("host", "path", "kind").agg(
        F.sum("count").alias("pages"), (entropy / F.log(F.sum("count") + 1e-9)).alias("importance")
    )
    judged = kinds.groupBy("host", "path").agg(
        (F.max("pages") < least_pages).alias("rare"), F.max("importance").alias("importance")
    )
    important = F.col("rare") | (F.col("importance") >= least_importance)
    branches = judged.select("host", F.explode("path").alias("branch"), important.alias("important"))
    removed = branches.groupBy("host", "branch").agg(F.bool_or("important").alias("important")).where("not important")
    # All nodes of these branches are on many pages, so a host has no more of them than its layouts.
    return removed.groupBy("host").agg(F.collect_list("branch").alias("removed"))


def extract_main_text(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    One row per input row.  A null or empty page, and one without main text, has an
    empty text.  Pages without a usable URL are judged by their own markup alone.
    """
    run = RunFolder(spark, "html-text")
    # As a stored table its size is known, so Spark broadcasts it only while it is small.
    branches = run.table(unimportant_branches(pages), "branches")
    source = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.col("html").cast("string").alias("html"),
        host_of(F.col("url")).alias("host"),
    ).join(branches, "host", "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed = batch.column("removed").to_pylist()
            texts = [main_text(p.as_py() or "", frozenset(r or ())) for p, r in zip(batch.column("html"), removed)]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    return source.select("page_id", "url", "html", "removed").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of all pages."""
    return extract_main_text(spark, spark.read.parquet(table_path(data_dir, "pages")))
