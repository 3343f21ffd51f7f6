"""Extract the main text of web pages with a two-pass, rule-based block classifier.

Based on Pomikalek, "Removing boilerplate and duplicate content from web corpora" (2011), using
the page's article and boilerplate markup as an additional signal.
"""

import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum
from functools import partial
from html.parser import HTMLParser
from itertools import accumulate
from string import punctuation
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from macadam.llm.frames import map_texts

# English, French, German and Spanish stop words, two lines per language.
STOP_WORDS = frozenset("""
    a about all an and are as at be been but by can for from had has have he her his i if in is it
    its not of on or our she that the their there they this to was we were which will with would you
    à au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne
    nous on ont ou par pas plus pour que qui sa se ses son sont sur un une vous
    aber als am an auch auf aus bei das dass dem den der des die ein eine einen einer er es für hat
    ich im in ist mit nach nicht oder sich sie sind über und von war wie wir wird zu zum zur
    al como con de del el en es esta este fue ha la las le lo los más muy no o para pero por
    que se si sin sobre son su sus también un una y ya
    """.split())

# HTML tags, grouped by how they affect the surrounding and enclosed text.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
_HIDDEN_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)

# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright footer gdpr header masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies reply share sharing sidebar social sponsor
    sponsored subscribe""".split()
)
# Full class names and ids that identify an article, and headings that start its comments section.
_ARTICLE_NAME_PATTERN = re.compile(
    r"(?i)(?<!\S)(article|entry|post|story)([-_]?(body|content))?(?!\S)"
)
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?i)[\d ]*(?:(?:reader )?comments?|leave a (?:comment|reply)|commentaires?|kommentare?"
    r"|comentarios?)[\d ():]*"
)
# Classes such as has-sidebar or tag-cookies describe an element's content, not its purpose.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"\S*\b(?:category|has|no|tag|with|without)[-_]\S*"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

Zone = Enum("Zone", "PAGE ARTICLE TITLE FORM FURNITURE UNSEEN")
Label = Enum("Label", "GOOD BAD FURNITURE LIKELY SHORT")


@dataclass(frozen=True)
class BlockThresholds:
    """Block classification thresholds: length in characters, stop word density and link density."""

    short: int = 70
    long: int = 200
    few_stop_words: float = 0.1
    many_stop_words: float = 0.2
    many_links: float = 0.33
    many_links_in_article: float = 0.66
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(
    pages: DataFrame, rules: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Add a ``text`` column with the article from each page's full ``html``, one block per line.

    Character references are decoded and whitespace within a block is collapsed. Null pages, empty
    pages and pages without an article yield an empty string. Malformed markup is parsed on a
    best-effort basis. Rows are processed independently, and empty input yields no rows.
    """
    text = map_texts(
        partial(_extract_text_batch, rules), "string", make_valid_utf8("html")
    )
    return pages.withColumn("text", text)


class _Block(NamedTuple):
    text: str
    link_share: float
    zone: Zone
    is_heading: bool


def _extract_text_batch(rules: BlockThresholds, pages: pa.Array) -> pa.Array:
    texts = []
    for html in pages.to_pylist():
        blocks = _BlockParser().read(html or "")
        labels = [_classify_block(block, rules) for block in blocks]
        comments_start = _find_comments_start(blocks, labels)
        blocks, labels = blocks[:comments_start], labels[:comments_start]
        content_blocks = _select_article_blocks(blocks, labels) or _select_page_blocks(
            blocks, labels
        )
        texts.append("\n".join(block.text for block in content_blocks))
    return pa.array(texts, pa.string())


def _classify_block(block: _Block, rules: BlockThresholds) -> Label:
    """Classify a block independently of its neighbours (first pass)."""
    in_article = block.zone is Zone.ARTICLE
    max_link_density = rules.many_links_in_article if in_article else rules.many_links
    if block.zone in (Zone.TITLE, Zone.FORM, Zone.FURNITURE):
        return Label.FURNITURE
    if block.link_share > max_link_density:
        return Label.BAD
    if not in_article and "©" in block.text and len(block.text) <= rules.long:
        return Label.BAD
    if len(block.text) < rules.short:
        return Label.SHORT
    words = block.text.lower().split()
    density = sum(word.strip(punctuation) in rules.stop_words for word in words) / len(
        words
    )
    if density >= rules.many_stop_words and len(block.text) > rules.long:
        return Label.GOOD
    # Tables, code and other languages also lack stop words, so in an article they stay unresolved.
    return Label.LIKELY if density >= rules.few_stop_words or in_article else Label.BAD


def _find_comments_start(blocks: list[_Block], labels: list[Label]) -> int | None:
    """Return the index of the heading that starts the comments section, if any.

    Reader comments look like prose, so they can only be detected by a heading after the article.
    """
    seen_prose = False
    for i, (block, label) in enumerate(zip(blocks, labels)):
        is_section_heading = block.is_heading and label is Label.SHORT
        if (
            seen_prose
            and is_section_heading
            and _COMMENTS_HEADING_PATTERN.fullmatch(block.text)
        ):
            return i
        seen_prose |= label in (Label.GOOD, Label.LIKELY)
    return None


def _select_article_blocks(blocks: list[_Block], labels: list[Label]) -> list[_Block]:
    """Select the content blocks of a page with article markup (second pass).

    Both article boundaries count as ``GOOD`` neighbours. If the article does not start with a
    heading, the heading immediately before it is used.
    """
    indices = [i for i, block in enumerate(blocks) if block.zone is Zone.ARTICLE]
    prev_index = indices[0] - 1 if indices else -1
    if (
        prev_index >= 0
        and blocks[prev_index].is_heading
        and labels[prev_index] is not Label.FURNITURE
    ):
        indices = indices if blocks[indices[0]].is_heading else [prev_index, *indices]
    neighbour_labels = _find_neighbour_labels(
        [labels[i] for i in indices], edge=Label.GOOD
    )
    return [
        blocks[i]
        for i, neighbours in zip(indices, neighbour_labels)
        if Label.GOOD in neighbours
    ]


def _select_page_blocks(blocks: list[_Block], labels: list[Label]) -> list[_Block]:
    """Select the content blocks of a page without article markup (second pass).

    A ``LIKELY`` block needs a ``GOOD`` neighbour, unless the page has no ``GOOD`` blocks. A
    ``SHORT`` block needs a ``GOOD`` neighbour and no ``BAD`` one, or must be the heading of a
    ``GOOD`` block.
    """
    no_good_blocks = Label.GOOD not in labels
    resolved_labels = []
    for label, neighbours in zip(
        labels, _find_neighbour_labels(labels, edge=Label.BAD)
    ):
        context_label = (
            Label.GOOD if no_good_blocks or Label.GOOD in neighbours else Label.BAD
        )
        resolved_labels.append(context_label if label is Label.LIKELY else label)
    return [
        block
        for block, neighbours in zip(
            blocks, _find_neighbour_labels(resolved_labels, edge=Label.BAD)
        )
        if (Label.GOOD in neighbours and Label.BAD not in neighbours)
        or (block.is_heading and neighbours[1] is Label.GOOD)
    ]


def _find_neighbour_labels(
    labels: list[Label], edge: Label
) -> list[tuple[Label, Label]]:
    """Return the nearest resolved label on either side of each block, or its own if resolved."""

    def forward_fill(previous: Label, current: Label) -> Label:
        return previous if current in (Label.LIKELY, Label.SHORT) else current

    preceding = list(accumulate(labels, forward_fill, initial=edge))[1:]
    following = list(accumulate(reversed(labels), forward_fill, initial=edge))[:0:-1]
    return list(zip(preceding, following))


class _BlockParser(HTMLParser):
    """Split a page into blocks at block-level elements and consecutive line breaks."""

    def __init__(self):
        super().__init__()
        self._blocks: list[_Block] = []
        self._open: list[tuple[str, Zone]] = [("", Zone.PAGE)]
        self._depth: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def read(self, html: str) -> list[_Block]:
        # Older parsers reject unknown marked sections, which browsers treat as comments.
        self.feed(html.replace("<![", "<!"))
        self.close()
        self._end_block()
        return self._blocks

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag == "br" and self._after_break:
            self._end_block()
        if tag in _BLOCK_TAGS:
            self._close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1][0] == tag:
            self._close(tag)
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS:
            self._open.append((tag, _zone(tag, dict(attrs), self._open[-1][1])))
            self._depth[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        zone = self._open[-1][1]
        if zone is Zone.UNSEEN:
            return
        self._parts.append(data)
        if not data.isspace():
            self._zone, self._after_break = zone, False
            self._is_heading = not _HEADING_TAGS.isdisjoint(self._depth)
            if "a" in self._depth:
                self._link_chars += len(" ".join(data.split()))

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its unclosed descendants."""
        closed_tag = None if tag in self._depth else tag
        while closed_tag != tag:
            closed_tag, _ = self._open.pop()
            self._depth[closed_tag] -= 1
            if not self._depth[closed_tag]:
                del self._depth[closed_tag]

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            link_density = self._link_chars / len(text)
            self._blocks.append(
                _Block(text, link_density, self._zone, self._is_heading)
            )
        self._parts, self._link_chars, self._after_break = [], 0, False


def _zone(tag: str, attrs: dict[str, str | None], parent_zone: Zone) -> Zone:
    """Determine an element's zone from its tag, its attributes and its parent's zone."""
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(
        attrs.get("style") or ""
    )
    if parent_zone is Zone.UNSEEN or tag in _HIDDEN_TAGS or is_hidden:
        return Zone.UNSEEN
    if "main" in (tag, attrs.get("role")) or attrs.get("itemprop") == "articleBody":
        return Zone.ARTICLE
    is_article = tag == "article"
    boilerplate_markers = {tag} & _BOILERPLATE_TAGS | {
        attrs.get("role")
    } & _BOILERPLATE_ROLES
    if ("class" in attrs or "id" in attrs) and tag not in ("html", "body"):
        names = _DESCRIPTIVE_CLASS_PATTERN.sub(
            "", f"{attrs.get('class') or ''} {attrs.get('id') or ''}"
        )
        is_article |= tag in _BLOCK_TAGS and bool(_ARTICLE_NAME_PATTERN.search(names))
        boilerplate_markers |= _BOILERPLATE_KEYWORDS.intersection(
            map(str.lower, _NAME_TOKEN_PATTERN.findall(names))
        )
    if boilerplate_markers and tag not in _BLOCK_TAGS:
        return Zone.UNSEEN
    # An article's header contains the headline as well as bylines and dates.
    if boilerplate_markers == {"header"} and parent_zone in (Zone.ARTICLE, Zone.TITLE):
        return Zone.ARTICLE if tag in _HEADING_TAGS else Zone.TITLE
    # Some sites wrap the whole page in one form.
    if boilerplate_markers == {"form"} and parent_zone is Zone.PAGE:
        return Zone.FORM
    if boilerplate_markers or parent_zone is Zone.FURNITURE:
        return Zone.FURNITURE
    return (
        Zone.ARTICLE
        if is_article or parent_zone is Zone.TITLE and tag in _HEADING_TAGS
        else parent_zone
    )
