"""Main text of web pages, with what a site repeats on its pages removed.

Each page is read into text blocks, and every element around a block into a
hash of its whole subtree.  Spark counts on how many pages of a host each
subtree occurs; those on many pages are the site's template and go, with all
blocks in them.  What HTML itself declares to be no content, such as
navigation, forms and scripts, goes as well.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regledger.session import work_dir

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr img".split())
NO_CONTENT = set("nav footer aside form script style noscript template button select textarea iframe object svg canvas head title dialog menu".split())
# Words in class, id or role that name parts beside the article.
BESIDE = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice notices alert popup modal overlay "
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager header masthead footer complementary contentinfo search sidebar aside widget toolbar "
    "comment comments respond disqus replies share sharing social related recommended newsletter subscribe subscription signup login".split()
)
COMMENTS = {"comment", "comments", "respond", "disqus", "replies", "reply"}
# Names such as "has-sidebar" describe the layout of what is around a part.
LAYOUT = re.compile(r"\b(?:has|with|no|without)-[a-z-]+")
# Opening one of these ends an open paragraph, list item or cell.
ENDS_P = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
RAW = set("script style textarea title noscript iframe".split())

# Quotes count only after an equals sign; elsewhere they are ordinary characters.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z)""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=\s|=|/|$)|display\s*:\s*none""", re.I)


PRIME, BASE = 2**61 - 1, 0x1B873593CC9E2D51


class _Element:
    __slots__ = ("tag", "gone", "main", "names", "first", "end", "beside", "comments", "holds_main")

    def __init__(self, tag: str, gone: bool, main: bool, names: str, first: int, beside: bool = False, comments: bool = False):
        self.tag, self.gone, self.main, self.names, self.first, self.end = tag, gone, main, names, first, first
        self.beside, self.comments, self.holds_main = beside, comments, False


def _outside(elements: list[_Element], n: int) -> list[bool]:
    """Which of ``n`` blocks are in none of the elements."""
    change = [0] * (n + 1)
    for e in elements:
        change[e.first] += 1
        change[e.end] -= 1
    return [not x for x in accumulate(change)][:n]


def read_page(html: str) -> tuple[list[str], list[tuple[int, int, int]]]:
    """The text blocks of a page in order, and its elements as (hash of the subtree, first block, end).

    Of a page with an article or main element only the blocks inside it are
    returned.  Within it, paragraphs, headings and list items are content
    even if a site repeats them, so only larger elements have hashes.

    An element named as a part beside the article goes, however long it is,
    unless the article is in it: an article or main element or, but for
    readers' comments, a main heading, or all text that the page has.
    """
    blocks: list[tuple[str, bool]] = []
    closed: list[_Element] = []
    stack = [_Element("", False, False, "", 0)]
    opened: Counter[str] = Counter()
    piece: list[str] = []

    def flush() -> None:
        text = " ".join("".join(piece).split())
        piece.clear()
        if text and not stack[-1].gone:
            blocks.append((text, stack[-1].main))

    def close() -> None:
        e = stack[-1]
        if e.tag not in INLINE:
            flush()
        stack.pop()
        opened[e.tag] -= 1
        e.end = len(blocks)
        if e.end > e.first and not e.gone:
            closed.append(e)

    def text_to(end: int) -> None:
        if end > at and not stack[-1].gone:
            piece.append(unescape(html[at:end]))

    at = 0
    while m := MARKUP.search(html, at):
        text_to(m.start())
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            depth = opened[tag] and next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            # A stray inline end tag doesn't close the blocks around it.
            if depth and not (tag in INLINE and any(stack[i].tag not in INLINE for i in range(depth + 1, len(stack)))):
                while len(stack) > depth:
                    close()
            continue
        if tag not in INLINE:
            flush()
        if tag in VOID:
            continue
        ends = ENDS.get(tag, ()) or (("p",) if tag in ENDS_P else ())
        for i in range(len(stack) - 1, 0, -1) if any(opened[t] for t in ends) else ():
            if stack[i].tag in ends:
                while len(stack) > i:
                    close()
                break
            if stack[i].tag not in INLINE and stack[i].tag != "p":
                break
        names = " ".join(filter(None, (x for n in NAMES.findall(m[3]) for x in n))).lower() if "=" in m[3] else ""
        main = stack[-1].main or tag in ("article", "main")
        words = set(re.split(r"[^a-z]+", LAYOUT.sub(" ", names))) if names else set()
        about = not COMMENTS.isdisjoint(words)
        beside = tag not in ("html", "body", "article", "main") and not BESIDE.isdisjoint(words)
        comment = tag == "article" and about
        gone = stack[-1].gone or tag in NO_CONTENT or (beside and tag in INLINE) or comment or (tag == "header" and not stack[-1].main) or bool(m[3] and HIDDEN.search(m[3]))
        if m[3].rstrip().endswith("/") and tag in ("svg", "path"):
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>|\Z", re.I).search(html, at)
            at = end.end()
            continue
        if not gone and (main and not stack[-1].main or tag == "h1"):
            for e in reversed(stack):
                e.holds_main |= main and not stack[-1].main or not e.comments
        stack.append(_Element(tag, gone, main, names, len(blocks), beside, about))
        opened[tag] += 1
    text_to(len(html))
    while len(stack) > 1:
        close()
    flush()
    gone = [e for e in closed if e.beside and not e.holds_main]
    left = _outside(gone, len(blocks))
    if blocks and not any(left):
        outer, low = set(), len(blocks)
        for e in reversed(gone):  # outer elements are closed after those inside them
            if e.end <= low:
                low = e.first
                outer |= set() if e.comments else {id(e)}
        left = _outside([e for e in gone if id(e) not in outer], len(blocks))
    inside = any(main for (_, main), stays in zip(blocks, left) if stays)
    keep = [stays and (main or not inside) for (_, main), stays in zip(blocks, left)]
    kept = [text for (text, _), stays in zip(blocks, keep) if stays]
    # Running hashes give that of any stretch of blocks at once.
    place, running, power = [0, *accumulate(map(int, keep))], [0], [1]
    for text in kept:
        running.append((running[-1] * BASE + int.from_bytes(blake2b(text.encode(), digest_size=7).digest())) % PRIME)
        power.append(power[-1] * BASE % PRIME)
    subtrees = []
    for e in closed:
        first, end = place[e.first], place[e.end]
        small = e.tag in INLINE or e.tag in ("html", "body", "article", "main") or (e.main and not re.fullmatch("div|section|table|ul|ol|dl|header|figure", e.tag))
        if end > first and not small:
            content = (running[end] - running[first] * power[end - first]) % PRIME
            key = blake2b(f"{e.tag} {e.names} {end - first} {content}".encode(), digest_size=8).digest()
            subtrees.append((int.from_bytes(key, "little", signed=True), first, end))
    return kept, subtrees


def extract_text(pages: DataFrame, least_pages: int = 5) -> DataFrame:
    """page_id, url and text, the main text of every row of ``pages`` (page_id, url, html).

    Blocks are joined by line breaks; the text is empty if nothing is left or
    html is null.  A subtree is template if it is on ``least_pages`` pages of
    its host or more, and on no fewer than the square root of their number:
    on a large host a small share is enough, but chance repeats are not.
    Pages with the same blocks count as one: copies of a page don't make its
    content a template.  The host is taken from the url; pages without one
    are a host of their own.  Repeated rows are kept.
    """
    spark, folder = pages.sparkSession, work_dir(pages.sparkSession, "page-text")
    host = F.coalesce(F.lower(F.regexp_extract(F.col("url").cast("string"), "^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#]*@)?([^/?#:]*)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", host.alias("host"), F.col("html").cast("string").alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                read = [read_page(x.as_py() or "") for x in batch.column("html")]
                element = pa.struct([("subtree", pa.int64()), ("first", pa.int32()), ("end", pa.int32())])
                elements = [[dict(zip(("subtree", "first", "end"), e)) for e in x[1]] for x in read]
                columns = [*batch.columns[:3], pa.array([x[0] for x in read], pa.list_(pa.string())), pa.array(elements, pa.list_(element))]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "host", "blocks", "elements"])

    kinds = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}
    read = rows.mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, host string, blocks array<string>, elements array<struct<subtree: bigint, first: int, end: int>>")
    read.withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(f"{folder}/read")
    read = spark.read.parquet(f"{folder}/read")

    read = read.withColumn("page", F.xxhash64("blocks"))
    subtrees = read.select("row", "host", "page", F.explode("elements").alias("e")).select("row", "host", "page", "e.*")
    of_host = read.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    often = subtrees.select("host", "subtree", "page").distinct().groupBy("host", "subtree").agg(F.count("*").alias("n")).where(F.col("n") >= least_pages)
    template = often.join(of_host, "host").where(F.col("n") * F.col("n") >= F.col("pages")).select("host", "subtree")
    own = subtrees.join(template, ["host", "subtree"]).groupBy("row").agg(F.collect_set(F.struct("first", "end")).alias("template"))
    own.write.parquet(f"{folder}/template")
    # Read back, the table's size is known: pages are not shuffled if few have anything to remove.
    own = spark.read.parquet(f"{folder}/template")
    kept = F.filter("blocks", lambda x, i: F.col("template").isNull() | ~F.exists("template", lambda t: (t["first"] <= i) & (i < t["end"])))
    return read.join(own, "row", "left").select("page_id", "url", F.array_join(kept, "\n").alias("text"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of all stored pages and its length in code points."""
    return extract_text(spark.read.parquet(f"{tables}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
