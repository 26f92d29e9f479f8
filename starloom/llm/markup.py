"""A lenient HTML tokenizer that splits a page into tags and text in linear time."""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator

# Elements that start a new block of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu
    nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
# Matches, in order: comments and declarations, elements not rendered as text, and all other tags.
_MARKUP_RE = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:--!?>|\Z)) | [!?][^>]*+>?
    | (iframe|noframes|noscript|script|style|template|textarea|title)(?=[\s/>]){_ATTRIBUTES_PATTERN}
      (?:(?<=/)>|>?(.*?)(?:</\1(?=[\s/>])[^>]*+>?|\Z))
    | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERLONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def tokenize_html(page: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield ``(text, tag, is_closing, raw_attrs)`` for each markup token and the text before it.

    ``raw_attrs`` is the unparsed attribute string. A non-rendered element, such as a script or the
    title, is emitted as a single closing tag with its content in place of ``raw_attrs``. Comments
    have an empty tag. The last token is always a closing ``html`` tag, even if the page has none.
    """
    parts = iter(
        [*_MARKUP_RE.split(page.removeprefix("\ufeff")), None, None, "/", "html", ""]
    )
    for text, hidden_tag, content, slash, tag, raw_attrs in zip(
        *[parts] * 6, strict=True
    ):
        if tag:
            yield text, tag.lower(), bool(slash), raw_attrs
        else:
            yield text, (hidden_tag or "").lower(), True, content or ""


def parse_attributes(raw_attrs: str) -> dict[str, str]:
    """Return a tag's attributes keyed by lowercase name, keeping the first of any duplicates."""
    matches = reversed(_ATTRIBUTE_RE.findall(raw_attrs))
    return {name.lower(): unescape("".join(values)) for name, *values in matches}


def to_plain_text(fragments: Iterable[str]) -> str:
    """Join text fragments, decoding character references and collapsing whitespace."""
    return " ".join("".join(map(unescape, fragments)).split())


def unescape(text: str) -> str:
    """Decode character references. Out-of-range code points become the replacement character."""
    return (
        html.unescape(_OVERLONG_CHAR_REF_RE.sub(r"&#\1", text)) if "&" in text else text
    )
