"""The main text of web pages, found by rules on blocks in two passes."""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.llm.tables import read_table, releasing

# A block of fewer characters says too little about itself.
SHORT_CHARS = 70
LONG_CHARS = 200
STOP_WORD_SHARE = 0.2
LINK_SHARE = 0.5

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their
they this to was we were which who will with you
aber als am an auch auf aus bei das dem den der des die durch ein eine einer für ich im in ist mit nach nicht
noch oder sich sie sind so und von war wie wird zu zum zur über
au aux avec ce cette dans de des du elle en est et il ils la le les leur mais ne nous on ou par pas plus pour
que qui sa se ses son sont sur un une vous
al como con de del el en es esta este fue ha la las le lo los más no o para pero por que se ser si sin sobre su
sus un una y
""".split())

# Elements whose content is no text, read up to their own end tag.
_RAW = frozenset(["script", "style", "title", "textarea", "iframe", "noembed", "noframes", "xmp"])
# Elements that hold everything but the main text.
_ASIDE = frozenset(["nav", "aside", "footer", "form", "noscript", "template", "button", "select", "svg", "dialog",
                    "menu", "object", "audio", "video", "canvas", "head"])
_BLOCK = frozenset("""address article blockquote body caption center dd details div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th
    thead tr ul aside""".split())
_HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in class, id or role that mark adverts, notices, menus, reader comments and the like.
_ASIDE_WORDS = frozenset("""ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar
    navigation newsletter notice notification pager pagination popup promo promotion related replies reply search
    share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget""".split())

# A quote opens a value only after an equals sign; elsewhere it is a character like any other.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)"""
                  r"""|<[!?/][^>]*(?:>|\Z)""", re.S)
_WORD = re.compile(r"[^\W\d_]+")
_MARK = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?<![\w-])(?:hidden(?![\w-])|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""",
                     re.I)


@dataclass
class Block:
    """A run of text between block borders, and where it stands."""

    text: str
    linked: int  # characters inside links
    heading: bool
    aside: bool  # inside an element that never holds main text
    article: int  # number of the article or main element around it, 0 if none


def _marks_aside(attributes: str) -> bool:
    for m in _MARK.finditer(attributes):
        value = next(filter(None, m.groups()), "")
        if not _ASIDE_WORDS.isdisjoint(re.sub(r"(?<=[a-z])(?=[A-Z])", " ", value).lower().replace("_", " ")
                                       .replace("-", " ").split()):
            return True
    return bool(_HIDDEN.search(attributes))


def _plain(pieces: Iterable[str]) -> str:
    """Pieces of markup-free source as text: character references decoded, white space as single spaces."""
    return " ".join(html.unescape("".join(pieces)).split())


def page_blocks(page: str) -> list[Block]:
    """All text blocks of a page in page order, also those of broken or cut-off markup."""
    blocks: list[Block] = []
    pieces: list[tuple[str, bool]] = []
    # Open elements as (name, is aside, article number); elements left open end with one around them.
    opened: list[tuple[str, bool, int]] = [("", False, 0)]
    within = Counter([""])  # how many elements of each name are open
    links, articles, at = 0, 0, 0

    def close_block() -> None:
        text = _plain(piece for piece, _ in pieces)
        if text:
            linked = len(_plain(piece for piece, in_link in pieces if in_link))
            blocks.append(Block(text, linked, any(within[name] for name in _HEADINGS), opened[-1][1], opened[-1][2]))
        pieces.clear()

    def close_element() -> str:
        name = opened.pop()[0]
        within[name] -= 1
        return name

    while tag := _TAG.search(page, at):
        if tag.start() > at:
            pieces.append((page[at:tag.start()], links > 0))
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in _BLOCK or name in _ASIDE or name in _RAW:
            close_block()
            links = 0
        elif name == "br":
            pieces.append((" ", links > 0))
        if tag[1]:
            if name == "a":
                links = 0
            if within[name]:
                while close_element() != name:
                    pass
        elif name in _RAW:
            end = re.compile(rf"</{name}(?![a-zA-Z0-9-])[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name == "a":
            links = 1
        elif name not in _VOID and name in _BLOCK | _ASIDE | {"span", "ins"}:
            aside, article = opened[-1][1:]
            if name in ("body", "main") or name == "article" and not aside:
                # A menu or header that was never closed ends where the content begins.
                aside = False
            if name in ("article", "main"):
                articles += 1
                article = articles
            if name in ("p", "li") and opened[-1][0] == name:
                close_element()
            outer_header = name == "header" and not article
            within[name] += 1
            opened.append((name, aside or name in _ASIDE or outer_header
                           or name not in ("html", "body", "main") and _marks_aside(tag[3]), article))
    pieces.append((page[at:], links > 0))
    close_block()
    return blocks


def _stop_word_share(text: str) -> float:
    words = _WORD.findall(text.lower())
    return sum(word in STOP_WORDS for word in words) / max(1, len(words))


def main_text(page: str) -> str:
    """The main text of a page, one line per block.

    First pass: a block is decided by itself.  Blocks of menus, footers,
    adverts and the like, and blocks that are mostly links, are out.  Other
    blocks are in if they are long and have the share of stop words of running
    text; short ones stay open.  Where most of the running text stands, in one
    article element or outside of all, less length is enough.  Long blocks
    without that share are out, but stay open in an article element.
    Second pass: an open block takes the label of the nearest decided block of
    the same article element, or outside of all, and is in if the ones before
    and after it are as near and disagree.  A heading goes with what follows
    it.  Without decided blocks, an article element is in if it has most of the
    running text, or most text on a page without running text.
    """
    blocks = page_blocks(page)
    shares = [_stop_word_share(b.text) for b in blocks]
    running: Counter[int] = Counter()
    unlinked: Counter[int] = Counter()
    labels: list[bool | None] = []
    for b, share in zip(blocks, shares):
        if b.aside or b.linked > LINK_SHARE * len(b.text):
            labels.append(False)
            continue
        if len(b.text) < SHORT_CHARS or b.heading:
            labels.append(None)
        elif share >= STOP_WORD_SHARE:
            labels.append(True)
            running[b.article] += len(b.text)
        else:
            labels.append(None if b.article or len(b.text) < LONG_CHARS else False)
        unlinked[b.article] += len(b.text) if b.article else 0
    texts = running or unlinked
    most = max(texts, key=texts.__getitem__, default=0)
    labels = [None if label and b.article != most and len(b.text) < LONG_CHARS else label
              for b, label in zip(blocks, labels)]

    decided: dict[int, list[int]] = {}
    for i, (b, label) in enumerate(zip(blocks, labels)):
        if label is not None:
            decided.setdefault(b.article, []).append(i)
    kept = []
    for i, (b, label) in enumerate(zip(blocks, labels)):
        if label is None:
            places = decided.get(b.article, [])
            later = bisect_left(places, i)
            near = places[max(0, later - 1):later + 1]
            if b.heading and later < len(places):
                near = [places[later]]
            closest = min((abs(i - j) for j in near), default=0)
            label = any(labels[j] for j in near if abs(i - j) == closest) if near else 0 < b.article == most
        if label:
            kept.append(b.text)
    return "\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row of ``pages`` (page_id, url, html).

    A null or empty page, or one without main text, has an empty text.  Rows
    are independent of each other.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "") for page in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        releasing(extract), "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
