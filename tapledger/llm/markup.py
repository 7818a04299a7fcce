"""A linear-time tokenizer for arbitrary HTML.

The standard library parser takes quadratic time on some malformed pages and raises on others; crawls contain both.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

START, END, TEXT = "start", "end", "text"

_MARKUP_PATTERN = re.compile(
    r"""<!(?=--).*?(?:-->|\Z) | <(?:[!?]|/(?![a-z]))[^>]*+>?
      | <(/?)([a-z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"(?i)</{tag}[\s/>]|\Z")
    for tag in ("script", "style", "textarea", "title")
}
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{1000,};?")


def events(page: str) -> Iterator[tuple[str, str, dict[str, str]]]:
    """Yield events for start tags (with attributes), end tags and decoded text. Comments are skipped."""
    pos = 0
    while match := _MARKUP_PATTERN.search(page, pos):
        if pos < match.start():
            yield TEXT, _unescape_html(page[pos : match.start()]), {}
        pos, (slash, name, raw_attrs) = match.end(), match.groups()
        if not name:
            continue
        tag = name.lower()
        if not slash:
            yield START, tag, {
                key.lower(): "".join(value)
                for key, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
            }
        if slash or raw_attrs[-2:] in ("/", " /", '"/', "'/"):
            yield END, tag, {}
        elif tag in _RAW_TEXT_END_PATTERNS:
            pos = _RAW_TEXT_END_PATTERNS[tag].search(page, pos).start()
    if pos < len(page):
        yield TEXT, _unescape_html(page[pos:]), {}


def _unescape_html(text: str) -> str:
    return (
        html.unescape(_OVERSIZED_CHARREF_PATTERN.sub("�", text))
        if "&" in text
        else text
    )
