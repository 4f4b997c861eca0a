"""The main text of web pages, without the template of their site.

Every page is parsed into text blocks.  The element subtrees that neither lie in its
article nor hold it are hashed, and Spark counts on how many different pages of a host each
occurs.  Only these hashes are stored: pages are parsed again for their texts, which take far
more room than time.  Subtrees recurring across many pages are template text and are deleted, as are
elements whose tag, role or class names them as navigation, notice, advert, form, comment or
the like.  Inside an article a name such as ``article-header`` or ``social science`` proves nothing:
there only a class or id that is one such word drops an element, and the counts decide on elements
that merely contain one.  Copies of a page count as one, so that an article found at many addresses is kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowvet.session import checkpoint_root

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strike strong sub sup time tt u var".split()
)
#: Elements that never hold article text.
ASIDE = frozenset(
    "aside button dialog footer form head header iframe menu nav noscript object script select style svg template textarea".split()
)
ROLES = frozenset("alert banner complementary contentinfo dialog form navigation search".split())
#: Words of class names and ids that mark such elements.
NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer header"
    " menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor sponsored"
    " subscribe toolbar widget".split()
)
#: An opening tag ends an open element of the first set, unless one of the second lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
ARTICLE = frozenset(("article", "main"))
#: Elements that hold the whole page, and so are never template text.
WHOLE = frozenset(("html", "body"))
#: Up to this many hashes of template subtrees are sent to every task, so that no page text is shuffled.
BROADCAST_SUBTREES = 2_000_000


class PageParser(HTMLParser):
    """Collects text blocks as ``[text, in an article, hashes of the subtrees around it]``."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, bool, list[int]]] = []
        #: Tag, dropped, in an article, blocks before it, whether its name is in doubt.
        self.open: list[tuple[str, bool, bool, int, bool]] = []
        self.text: list[str] = []

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            self.blocks.append((text, bool(self.open and self.open[-1][2]), []))

    def close_top(self) -> None:
        tag, _, article, first, doubtful = self.open[-1]
        if tag not in INLINE:
            self.flush()
            inside = self.blocks[first:]
            if inside and (doubtful or tag not in WHOLE and not article and not any(b[1] for b in inside)):
                h = xxhash.xxh64_intdigest("\n".join([tag, *(b[0] for b in inside)])) - (1 << 63)
                for block in inside:
                    block[2].append(h)
        self.open.pop()

    def end_open(self, tags: set[str], stops: set[str]) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in stops:
                return
            if self.open[i][0] in tags:
                while len(self.open) > i:
                    self.close_top()
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if not (self.open and self.open[-1][1]):
                self.text.append(" ")
            return
        if tag not in INLINE:
            self.end_open({"p"}, {"table", "td", "button", "object"})
            if tag in ENDS:
                self.end_open(*ENDS[tag])
            self.flush()
        _, dropped, article, _, _ = self.open[-1] if self.open else ("", False, False, 0, False)
        doubtful = False
        if not dropped:
            given = dict(attrs)
            given_names = [(given.get(a) or "").lower().strip() for a in ("class", "id")]
            named = not NAMES.isdisjoint(re.split(r"[\s_-]+", " ".join(given_names)))
            if article and named and NAMES.isdisjoint(given_names):
                named, doubtful = False, True
            dropped = (
                tag in ASIDE
                and not (tag == "header" and article)
                or tag not in ARTICLE | WHOLE
                and (named or given.get("role") in ROLES or "hidden" in given)
            )
        self.open.append((tag, dropped, article or tag in ARTICLE and not dropped, len(self.blocks), doubtful))

    def handle_endtag(self, tag: str) -> None:
        if any(element[0] == tag for element in self.open):
            self.end_open({tag}, set())

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.text.append(data)


def page_blocks(html: str | None) -> list[tuple[str, bool, list[int]]]:
    parser = PageParser()
    parser.feed(html or "")
    parser.close()
    while parser.open:
        parser.close_top()
    parser.flush()
    return parser.blocks


def main_text(
    pages: DataFrame, share: float = 0.2, min_pages: int = 5, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """One row per input row: ``id_col``, ``url_col``, ``text`` and ``n_chars``.

    Where a page has an article (``article`` or ``main`` element with text), its text is
    the blocks of that; otherwise all blocks outside dropped elements and template
    subtrees.  A subtree is template text when it occurs on over ``share`` of the host's pages
    and on ``min_pages`` at least, pages with the same text counting once.  White space in a block becomes one space; blocks are
    joined by an empty line.  Null, empty and text-free pages give an empty text.  Pages
    without a URL form one host.
    """
    checkpoint_root(pages.sparkSession)

    @F.pandas_udf("array<struct<text:string,article:boolean,subtrees:array<bigint>>>")
    def parse(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(page_blocks)

    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))
    parsed = pages.select(
        F.col(id_col).alias("_id"), F.col(url_col).alias("_url"), host.alias("_host"), parse(F.col(html_col)).alias("_blocks")
    )
    hashes = F.array_distinct(F.flatten(F.transform("_blocks", lambda b: b["subtrees"]))).alias("_subtrees")
    page = F.xxhash64(F.transform("_blocks", lambda b: b["text"])).alias("_page")
    hashed = parsed.select("_host", page, hashes).checkpoint()

    subtrees = hashed.select("_host", "_page", F.explode("_subtrees").alias("_subtree"))
    pages_of = hashed.groupBy(F.col("_host").alias("_h")).agg(F.count_distinct("_page").alias("_pages"))
    template = subtrees.groupBy("_host", "_subtree").agg(F.count_distinct("_page").alias("_n")).where(F.col("_n") >= min_pages)
    template = template.join(pages_of, F.col("_host") == F.col("_h")).where(F.col("_n") > share * F.col("_pages"))
    # At most 1 / share times the subtrees of an average page for each host.
    removed = template.groupBy(F.col("_host").alias("_of")).agg(F.collect_list("_subtree").alias("_removed")).checkpoint()
    n = removed.agg(F.sum(F.size("_removed"))).first()[0] or 0

    has_article = F.exists("_blocks", lambda b: b["article"])
    kept = F.when(has_article, F.filter("_blocks", lambda b: b["article"])).otherwise(F.col("_blocks")).alias("_kept")
    rows = parsed.select("_id", "_url", "_host", kept)
    rows = rows.join(F.broadcast(removed) if n <= BROADCAST_SUBTREES else removed, F.col("_host") == F.col("_of"), "left")
    left = F.filter("_kept", lambda b: ~F.coalesce(F.arrays_overlap(b["subtrees"], F.col("_removed")), F.lit(False)))
    text = F.array_join(F.transform(left, lambda b: b["text"]), "\n\n")
    return rows.select(F.col("_id").alias(id_col), F.col("_url").alias(url_col), text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
