"""Parse a web page into a tree of block elements and text nodes, and extract per-node features."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby

from tapledger.llm.markup import END, START, events

# Tags grouped by their role in the HTML standard.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "blockquote caption dd dl dt figcaption li ol p pre ul".split()
)
_BLOCK_TAGS = _PROSE_TAGS | set(
    "address article aside br center details dialog div fieldset figure footer form header hgroup hr main menu nav "
    "section summary table tbody td tfoot th thead tr".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Tags and class, id or role keywords that indicate article content or boilerplate.
_ARTICLE_TAGS = {"article", "main"}
_ARTICLE_WORDS = set("article content entry main post story".split())
_BOILERPLATE_TAGS = set("aside button dialog footer form header label menu nav".split())
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs byline comment comments "
    "complementary consent contentinfo cookie cookies copyright discussion foot footer gdpr header masthead menu meta "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies reply responses share side "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_SHORT_CHARS, _LONG_CHARS = 25, 120

# Node features and their weights before training.
PRIOR_WEIGHTS = {
    "element": 0.0,
    "text": -1.5,
    "in_furniture": -14.0,
    "in_article": 4.0,
    "beside_article": -4.0,
    "in_core": 3.0,
    "mostly_links": -5.0,
    "prose_tag": 0.5,
    "headline": 3.0,
    "short": -0.3,
    "long": 0.7,
}
MARKUP_FEATURES = ("in_furniture", "in_article", "beside_article")


@dataclass(slots=True)
class Node:
    """An element, or a ``text`` node on the output line ``block``. Parents are stored before their children.

    ``plain_chars`` excludes links, headlines and boilerplate. ``is_titled`` indicates a headline outside boilerplate.
    """

    parent: int
    tag: str
    is_furniture: bool = False
    marks_article: bool = False
    is_article: bool = False
    text: list[str] | None = None
    block: int = -1
    chars: int = 0
    link_chars: int = 0
    holds_headline: bool = False
    holds_main: bool = False
    plain_chars: int = 0
    is_titled: bool = False


class PageTree:
    """A parsed page. Tolerates malformed HTML and infers omitted optional end tags."""

    def __init__(self, html: str) -> None:
        self.nodes = [Node(-1, "body")]
        # Stack of open elements: (tag, index of the node that receives its text, whether that text is hidden).
        self._open: list[tuple[str, int, bool]] = [("", 0, False)]
        self._open_tags: Counter[str] = Counter()
        self._block = 0
        for event_type, value, attributes in events(html):
            if event_type == START:
                self._start(value, attributes)
            elif event_type == END:
                self._end(value)
            else:
                self._add_text(value)
        self._settle_marks()

    def lines(self, mask: Iterable[bool]) -> dict[int, str]:
        """Return the text of the nodes selected by ``mask``, keyed by block, with whitespace collapsed."""
        text_nodes = (
            node
            for node, is_selected in zip(self.nodes, mask)
            if is_selected and node.text
        )
        blocks = groupby(text_nodes, lambda node: node.block)
        texts = (
            (block, "".join(part for node in group for part in node.text))
            for block, group in blocks
        )
        return {
            block: line for block, text in texts if (line := " ".join(text.split()))
        }

    def features(self) -> list[tuple[bool, ...]]:
        """Return each node's feature vector, in ``PRIOR_WEIGHTS`` order."""
        article_idx = self._article()
        has_article = article_idx is not None
        in_article = self._within(article_idx)
        in_core = self._within(
            self._core(in_article if has_article else self._within(0))
        )
        rows = []
        for idx, node in enumerate(self.nodes):
            is_text = bool(node.text)
            markup_flags = (
                node.is_furniture,
                in_article[idx],
                has_article and not in_article[idx],
            )
            tag_flags = (
                is_text and node.tag in _PROSE_TAGS,
                is_text and node.tag == "h1",
            )
            length_flags = (
                is_text and node.chars < _SHORT_CHARS,
                is_text and node.chars > _LONG_CHARS,
            )
            is_mostly_links = is_text and 5 * node.link_chars > 4 * node.chars
            rows.append(
                (
                    not is_text,
                    is_text,
                    *markup_flags,
                    in_core[idx],
                    is_mostly_links,
                    *tag_flags,
                    *length_flags,
                )
            )
        return rows

    def marked_runs(self) -> list[bool]:
        """Return a mask of the non-boilerplate text nodes inside the element marked up as the article."""
        in_article = self._within(self._article())
        return [
            bool(node.text) and is_inside and not node.is_furniture
            for node, is_inside in zip(self.nodes, in_article)
        ]

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1][2]:
            self._block += 1
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS and not any(
            self._open_tags[name] for name in _HIDDEN_TAGS & self._open_tags.keys()
        ):
            self._end("p")
            while (
                current_tag := self.nodes[self._open[-1][1]].tag
            ) in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(current_tag)
        _, node_idx, is_hidden = self._open[-1]
        is_hidden |= (
            tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        attr_text = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
        keywords = (
            {word.lower() for word in _NAME_WORD_PATTERN.findall(attr_text)}
            if not self._open_tags["pre"]
            else set()
        )
        is_boilerplate = tag in _BOILERPLATE_TAGS or bool(keywords & _BOILERPLATE_WORDS)
        if tag in _BLOCK_TAGS or is_boilerplate:
            self.nodes.append(
                Node(
                    node_idx,
                    tag,
                    is_boilerplate,
                    tag in _ARTICLE_TAGS or bool(keywords & _ARTICLE_WORDS),
                )
            )
            node_idx = len(self.nodes) - 1
        self._open.append((tag, node_idx, is_hidden))
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag, _, is_hidden = self._open.pop()
            self._open_tags[closed_tag] -= 1
            self._block += closed_tag in _BLOCK_TAGS and not is_hidden

    def _add_text(self, data: str) -> None:
        _, parent, is_hidden = self._open[-1]
        node = self.nodes[-1]
        if is_hidden or (node.block != self._block and not data.strip()):
            return
        if node.block != self._block or node.parent != parent:
            self.nodes.append(
                node := Node(parent, self.nodes[parent].tag, text=[], block=self._block)
            )
        node.text.append(data)
        node.chars += len(data.strip())
        node.link_chars += len(data.strip()) if self._open_tags["a"] else 0

    def _settle_marks(self) -> None:
        """Propagate flags and character counts through the tree, ignoring boilerplate markers on article wrappers."""
        for node in self.nodes[:0:-1]:
            parent = self.nodes[node.parent]
            parent.chars += node.chars
            parent.holds_headline |= node.holds_headline or node.tag == "h1"
            is_main = node.tag == "main" or (
                node.tag == "article" and node.holds_headline
            )
            parent.holds_main |= node.holds_main or is_main
        for node in self.nodes[1:]:
            parent = self.nodes[node.parent]
            is_dominant = node.tag == "article" or (
                node.tag != "header" and 2 * node.chars > self.nodes[0].chars
            )
            is_wrapper = node.holds_main or (
                node.holds_headline and (is_dominant or parent.is_article)
            )
            node.is_furniture = parent.is_furniture or (
                node.is_furniture and not is_wrapper
            )
            node.is_article = node.marks_article or parent.is_article
        for node in self.nodes[:0:-1]:
            if node.text and not node.is_furniture:
                node.is_titled = node.tag == "h1"
                node.plain_chars = 0 if node.is_titled else node.chars - node.link_chars
            self.nodes[node.parent].plain_chars += node.plain_chars
            self.nodes[node.parent].is_titled |= node.is_titled

    def _article(self) -> int | None:
        """Return the index of the most likely article among the elements marked up as one, or None."""
        nodes = self.nodes

        def rank_key(idx: int) -> tuple:
            node = nodes[idx]
            return (
                node.is_titled and node.tag == "article",
                node.is_titled and node.plain_chars > 0,
                node.plain_chars,
            )

        candidates = (
            idx
            for idx, node in enumerate(nodes)
            if node.marks_article and any(rank_key(idx))
        )
        best = max(candidates, key=rank_key, default=None)
        if best is None or nodes[best].tag == "article":
            return best
        # Weaker markers often include surrounding content, so prefer a descendant with the headline and most of the text.
        in_subtree = self._within(best)
        half_chars = nodes[best].plain_chars / 2
        dominant = (
            n
            for n, node in enumerate(nodes)
            if in_subtree[n] and node.plain_chars > half_chars and node.tag != "section"
        )
        return max(
            (n for n in dominant if nodes[n].is_titled or nodes[n].tag == "article"),
            default=best,
        )

    def _core(self, is_eligible: list[bool]) -> int:
        """Return the index of the container with the most plain text, discounting nested containers by depth.

        The score is doubled for the innermost container that has both a headline and body text.
        """
        containers = [0] * len(self.nodes)
        scores = [0.0] * len(self.nodes)
        for idx, node in enumerate(self.nodes[1:], 1):
            inherits_container = (
                node.text
                or node.tag in _PROSE_TAGS
                or (node.tag == "section" and node.parent > 0)
            )
            containers[idx] = containers[node.parent] if inherits_container else idx
            scores[containers[idx]] += (
                node.plain_chars if node.text and is_eligible[idx] else 0
            )
        direct_scores = list(scores)
        for idx in range(len(scores) - 1, 0, -1):
            scores[containers[self.nodes[idx].parent]] += (
                direct_scores[idx] + scores[idx]
            ) / 3
        titled_nodes = [
            idx
            for idx, node in enumerate(self.nodes)
            if node.is_titled and node.plain_chars
        ]
        scores[containers[max(titled_nodes, default=0)]] *= (
            2 if any(titled_nodes) else 1
        )
        return scores.index(max(scores))

    def _within(self, root_idx: int | None) -> list[bool]:
        in_subtree = [False] * (len(self.nodes) + 1)
        for idx, node in enumerate(self.nodes):
            in_subtree[idx] = idx == root_idx or in_subtree[node.parent]
        return in_subtree
