"""The main text of web pages, with boilerplate found across the pages of a host.

A page is cut into blocks of text.  Elements that are never part of an article, such
as menus and scripts, go by their tag or by what their class, id or role says.  If
the page marks its article, the rest of the page goes too.

What is left still needs evidence from the neighbours of a page.  The words of all pages of a host
form one long stream, and a suffix array over it would bring equal stretches
together.  Here the suffixes are dealt by host and by their first eight words, which
brings the same stretches together without one task per host.  Stretches that occur
on several pages of the host are boilerplate and go, and the unique runs stay.  What
counts is how many different texts stand around a stretch, so copies of a page, whole
or with a few words changed, do not make its article boilerplate.

Articles of a host may quote the same passage, so a marked article is cut more carefully.
It loses only whole blocks, such as a call to subscribe, that stand in most articles of the host.
Hardly any stretch does, so stretches are first counted by the few bits of their place, which
rules out nearly all of them, and only the others are moved and counted one by one.
"""

from __future__ import annotations

import re
from html import unescape

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.frames import hot_join, map_batches, stored
from playlens.llm.shingles import runs_of_words, text_bytes, word_bounds, word_hashes
from playlens.sources.tables import table_path

# Words that a repeated stretch has at least; shorter blocks count as a whole.
STRETCH = 8
# Pages of a host that hold a stretch of boilerplate, at least, each with another text around it.
PAGES = 3
# Words that a page does not share, as a part of all its words, that make it another text.
OWN_SHARE = 0.1
# Places that the stretches of a host's articles are dealt to before they are counted one by one; a bitmap holds 32768.
PLACES = 4096

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*"|'[^']*'|[^"'>])*+|[^>]*)>""", re.DOTALL
)
_NAMED = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
# Class names that tell what a page has or how something stands, not what an element is.
_STATE = re.compile(r"(?<!\S)(?:(?:has|with|no|without)[-_]\S+|\S+[-_](?:open|closed|enabled|disabled)(?!\S))", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)

# Elements whose content is no markup: it ends at their own end tag only.
RAW = {"script", "style", "title", "textarea", "iframe", "noembed", "noframes", "xmp"}
NEVER_TEXT = {
    "nav", "footer", "aside", "form", "menu", "dialog", "template", "noscript", "button", "select", "svg", "canvas",
    "object", "audio", "video",
}
ARTICLE = {"article", "main"}
BLOCKS = {
    "address", "article", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hgroup", "hr", "html", "legend", "li", "main",
    "ol", "p", "pre", "search", "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul", "caption",
}
SPACES = {"br", "td", "th", "img"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Parts of class names, ids and roles that mark what is no article text.
BOILERPLATE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "login", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo", "promotion", "related", "replies",
    "search", "share", "sharing", "sidebar", "signup", "skip", "social", "sponsor", "sponsored", "subscribe", "toolbar",
    "widget",
}
ARTICLE_NAMES = {"article", "main", "articlebody", "maincontent", "post", "entry", "story"}


def _names(attributes: str) -> set[str]:
    """The parts of an element's class names, id and role, in lower case."""
    if "=" not in attributes:
        return set()
    found = " ".join(next(filter(None, match), "") for match in _NAMED.findall(attributes))
    found = _STATE.sub(" ", found)
    return set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", found).lower()))


def page_blocks(html: str | None) -> tuple[list[str], bool]:
    """The blocks of text that may be article text, and whether the page marks its article.

    White space inside a block is one space, and blocks are never empty.  Elements
    that are not closed reach to the end of what holds them.  If the only articles
    are in elements that go by their names, the names are taken to be wrong when
    these articles hold more text than the rest of the page.
    """
    blocks, marked, passed_over = _cut(html or "", by_name=True)
    if passed_over:
        others, found, _ = _cut(html or "", by_name=False)
        if found and sum(map(len, others)) > sum(map(len, blocks)):
            return others, True
    return blocks, marked


def _cut(html: str, by_name: bool) -> tuple[list[str], bool, bool]:
    """The blocks, whether they are a marked article, and whether names hid the only articles.

    Without `by_name`, names leave out elements inside articles only.
    """
    blocks: list[tuple[str, bool]] = []
    words: list[str] = []
    # The open boilerplate element as [tag, depth, whether it goes by its names], and the
    # open article as [tag, depth].
    left_out: list | None = None
    article: list | None = None
    marked = passed_over = any_article = False
    # How many article elements are open.
    articles = 0
    place = 0

    def close() -> None:
        text = " ".join("".join(words).split())
        if text:
            blocks.append((text, article is not None))
        words.clear()

    while place < len(html):
        match = _TOKEN.search(html, place)
        stop = match.start() if match else len(html)
        if left_out is None and stop > place:
            words.append(unescape(html[place:stop]))
        if match is None:
            break
        place = match.end()
        if match[2] is None:
            continue
        tag, ends = match[2].lower(), bool(match[1])
        if not ends and tag in RAW:
            end = re.compile(f"</{re.escape(tag)}", re.IGNORECASE).search(html, place)
            place = end.start() if end else len(html)
            continue
        if left_out is not None:
            if tag == left_out[0]:
                left_out[1] += -1 if ends else 1
                if not left_out[1]:
                    left_out = None
                continue
            # An article does not start inside a menu: the menu was never closed.
            unclosed = not ends and tag in ARTICLE and article is None and left_out[0] in NEVER_TEXT
            named = unclosed and by_name and _names(match[3]) & BOILERPLATE_NAMES
            if not unclosed or named:
                passed_over |= not ends and tag in ARTICLE and bool(left_out[2] or named)
                continue
            left_out = None
        if tag in BLOCKS or tag in NEVER_TEXT:
            close()
        elif tag in SPACES:
            words.append(" ")
        if tag in VOID:
            continue
        if ends:
            articles = max(articles - (tag == "article"), 0)
            if article is not None and tag == article[0]:
                article[1] -= 1
                if not article[1]:
                    article = None
            continue
        names = _names(match[3])
        # An article inside an article is a comment or the like if its names say so.
        named = names & BOILERPLATE_NAMES and (articles or (by_name and tag not in ARTICLE))
        unseen = tag in NEVER_TEXT or (tag == "header" and article is None) or (match[3] and _HIDDEN.search(match[3]))
        if tag not in ("html", "body") and (named or unseen):
            close()
            left_out = [tag, 1, not unseen]
            continue
        if tag == "article":
            articles, any_article = articles + 1, True
        if article is not None:
            article[1] += tag == article[0]
        elif tag in ARTICLE or (tag in ("div", "section") and names & ARTICLE_NAMES):
            article, marked = [tag, 1], True
    close()
    inside = [text for text, own in blocks if own]
    passed_over = passed_over and not (any_article and inside)
    return (inside, True, passed_over) if marked and inside else ([text for text, _ in blocks], False, passed_over)


def block_stretches(block: str) -> np.ndarray:
    """A hash for each run of STRETCH words; a shorter block is one run."""
    data = text_bytes(block)
    words = word_hashes(data, *word_bounds(data), fold_case=False)
    return runs_of_words(words, min(STRETCH, len(words)))


def tiling_stretches(blocks: list[str]) -> list[np.ndarray]:
    """For each block, the stretches that follow each other from its start and cover it; none for a shorter block."""
    data = text_bytes("\n".join(blocks))
    words = word_hashes(data, *word_bounds(data), fold_case=False)
    runs = runs_of_words(words, STRETCH).view(np.int64) if len(words) >= STRETCH else np.empty(0, dtype=np.int64)
    tiles, start = [], 0
    for block in blocks:
        size = block.count(" ") + 1
        last = start + size - STRETCH
        tiles.append(runs[[*range(start, last, STRETCH), last]] if size >= STRETCH else runs[:0])
        start += size
    return tiles


def article_stretches(blocks: list[str]) -> np.ndarray:
    """The stretches that cover the blocks of an article."""
    return np.concatenate(tiling_stretches(blocks)) if blocks else np.empty(0, dtype=np.int64)


def unrepeated_blocks(blocks: list[str], repeated: set[int]) -> list[str]:
    """The blocks without those that repeated stretches cover from start to end."""
    if not repeated:
        return blocks
    tiles = [own.tolist() for own in tiling_stretches(blocks)]
    return [block for block, own in zip(blocks, tiles) if not own or not repeated.issuperset(own)]


def unique_runs(blocks: list[str], repeated: set[int]) -> list[str]:
    """The blocks without the words that repeated stretches cover."""
    kept = []
    for block in blocks:
        stretches = block_stretches(block).view(np.int64).tolist()
        words = block.split(" ")
        covered = np.zeros(len(words) + 1, dtype=np.int64)
        for place, stretch in enumerate(stretches):
            if stretch in repeated:
                covered[place] += 1
                covered[min(place + STRETCH, len(words))] -= 1
        left = [word for word, times in zip(words, np.cumsum(covered)) if not times]
        if left:
            kept.append(" ".join(left))
    return kept


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of whole pages.

    Needs the columns page_id, url and html; others are ignored.  Returns page_id, url,
    text (blocks in page order, joined by a line feed; empty if there are none) and
    n_chars.  Character references are decoded.  A null html counts as empty.  Pages
    without a url count as one host.  Repeated rows give repeated results, and an empty
    table gives an empty result.
    """

    def parse(rows: list, page_ids: list, urls: list, htmls: list) -> tuple:
        found = [page_blocks(html) for html in htmls]
        hosts = [re.sub(r"^[a-z]+://|[/?#:].*$", "", (url or "").lower(), flags=re.DOTALL) for url in urls]
        return rows, page_ids, urls, hosts, [blocks for blocks, _ in found], [marked for _, marked in found]

    parsed = stored(
        map_batches(
            pages.select(F.monotonically_increasing_id().alias("row"), F.col("page_id").cast("long"), "url", "html"),
            parse, "row long, page_id long, url string, host string, blocks array<string>, marked boolean",
        ).withColumns({"host": F.xxhash64("host"), "around": F.xxhash64("blocks")}),
        "page-blocks",
    )
    articles = _without_common_blocks(parsed.where("marked"))
    others = _without_repeats(parsed.where("not marked"))
    return articles.union(others).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def _distinctive(own: list[str], blocks: list[str]) -> str:
    """What is left of a page; nothing if it is too little to tell the page from its copies."""
    kept, words = (sum(len(block.split(" ")) for block in each) for each in (own, blocks))
    return "\n".join(own) if kept >= OWN_SHARE * words else ""


def _without_common_blocks(pages: DataFrame) -> DataFrame:
    """The text of marked articles without the blocks that most articles of their host hold."""

    def deal(hosts: list, blocks: list) -> tuple:
        return hosts, [np.unique(article_stretches(own) % PLACES) for own in blocks]

    # Copies count here too, so a place has at least as many pages as each of its stretches has texts.
    places = stored(
        map_batches(pages.select("host", "blocks"), deal, "host long, places array<long>")
        .select("host", F.explode("places").alias("place")).groupBy("host", "place").agg(F.count("*").alias("pages"))
        .where(F.col("pages") >= PAGES),
        "stretch-places",
    )
    common = _common_stretches(pages.select("host", "around", "blocks"), places)

    def rest(hosts: list, arounds: list, blocks: list, stretches: list) -> tuple:
        left = []
        for own, held in zip(blocks, map(set, stretches)):
            holds = not held.isdisjoint(article_stretches(own).tolist())
            left.append(_distinctive(unrepeated_blocks(own, held), own) if holds else None)
        return hosts, arounds, blocks, left

    # Where no stretch is common, the texts around them stay what they were.
    by_rest = map_batches(
        pages.join(common, "host").select("host", "around", "blocks", "repeated"), rest,
        "host long, around long, blocks array<string>, own string",
    ).select("host", F.when(F.col("own").isNull(), F.col("around")).otherwise(F.xxhash64("own")).alias("around"), "blocks")

    def keep(page_ids: list, urls: list, blocks: list, stretches: list) -> tuple:
        return page_ids, urls, [
            "\n".join(unrepeated_blocks(own, set(held or ()))) for own, held in zip(blocks, stretches)
        ]

    return map_batches(
        pages.join(_common_stretches(by_rest, places), "host", "left").select("page_id", "url", "blocks", "repeated"),
        keep, "page_id long, url string, text string",
    )


def _common_stretches(pages: DataFrame, places: DataFrame) -> DataFrame:
    """For each host, the stretches that stand in most of its different texts, and in PAGES at least.

    `places` has the pages of each place of a host.  These and the results are small and
    stored, so their size is known and joining them spares a shuffle of the texts.
    """
    texts = stored(
        pages.select("host", "around").distinct().groupBy("host").agg(F.count("*").alias("texts")), "texts-of-hosts"
    )
    likely = stored(
        places.join(texts, "host").where("2 * pages > texts").groupBy("host").agg(F.bitmap_construct_agg("place").alias("places")),
        "likely-places",
    )

    def among(hosts: list, arounds: list, blocks: list, likely_places: list) -> tuple:
        found = []
        for own, bitmap in zip(blocks, likely_places):
            held = np.unique(article_stretches(own))
            place = held % PLACES
            found.append(held[np.frombuffer(bitmap, dtype=np.uint8)[place >> 3] >> (place & 7) & 1 == 1])
        return hosts, arounds, found

    held = map_batches(
        pages.join(likely, "host").select("host", "around", "blocks", "places"), among,
        "host long, around long, stretches array<long>",
    ).select("host", "around", F.explode("stretches").alias("stretch"))
    return stored(
        held.distinct().groupBy("host", "stretch").agg(F.count("*").alias("pages")).where(F.col("pages") >= PAGES)
        .join(texts, "host").where("2 * pages > texts").groupBy("host").agg(F.collect_set("stretch").alias("repeated")),
        "common-stretches",
    )


def _without_repeats(pages: DataFrame) -> DataFrame:
    """The text of pages that mark no article, without stretches that their host repeats."""

    def stretch(rows: list, hosts: list, blocks: list, texts: list) -> tuple:
        made = []
        for row, host, own, text in zip(rows, hosts, blocks, texts):
            hashes = {each for block in own for each in block_stretches(block).view(np.int64).tolist()}
            made += [(row, host, each, text) for each in hashes]
        return tuple(zip(*made)) or ((), (), (), ())

    suffixes = stored(
        map_batches(
            pages.select("row", "host", "blocks", "around"), stretch, "row long, host long, stretch long, around long"
        ).select("row", "stretch", "around", F.xxhash64("host", "stretch").alias("suffix")),
        "page-stretches",
    )

    def rest(rows: list, blocks: list, stretches: list) -> tuple:
        return rows, [_distinctive(unique_runs(own, set(held)), own) for own, held in zip(blocks, stretches)]

    rests = stored(
        map_batches(
            pages.join(_repeated(suffixes), "row").select("row", "blocks", "repeated"), rest, "row long, own string"
        ).select("row", F.xxhash64("own").alias("around")),
        "page-rests",
    )
    # Once stored, its size is known, and a small table spares a shuffle of the texts.
    repeated = stored(
        _repeated(stored(suffixes.drop("around").join(rests, "row"), "stretches-by-rest")), "repeated-stretches"
    )

    def keep(page_ids: list, urls: list, blocks: list, stretches: list) -> tuple:
        return page_ids, urls, [
            "\n".join(unique_runs(own, set(held or ()))) for own, held in zip(blocks, stretches)
        ]

    return map_batches(
        pages.join(repeated, "row", "left").select("page_id", "url", "blocks", "repeated"), keep,
        "page_id long, url string, text string",
    )


def _repeated(suffixes: DataFrame) -> DataFrame:
    """For each row, its stretches that PAGES different texts of the host stand around."""
    shared = stored(
        suffixes.select("suffix", "around").distinct().groupBy("suffix").agg(F.count("*").alias("pages"))
        .where(F.col("pages") >= PAGES).select("suffix"),
        "shared-stretches",
    )
    return hot_join(suffixes, shared, "suffix", spread_by="row").groupBy("row").agg(
        F.collect_set("stretch").alias("repeated")
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text(spark.read.parquet(table_path(data_dir, "pages")))
