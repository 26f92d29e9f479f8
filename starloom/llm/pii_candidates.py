"""Rule-based PII matching, candidate generation and feature extraction.

Strict rules match the standard formats. Generators propose many more candidates, including
overlapping spans over the same digits, for a model to classify. Offsets are in code points, with
an exclusive end. Every scan runs in time linear in the text length.
"""

from __future__ import annotations

import re
import string
from collections import deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.boosting import FEATURE_VALUES

PII_KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(len(PII_KINDS))
# A text that does not match this pattern has no rule matches or candidates.
PREFILTER_PATTERN = (
    r"(?i)@|[0-9]{4}|[0-9][^0-9]{1,3}[0-9]|[\[({<]at[\])}>]| dot |::|:[0-9a-f]{1,4}:"
)
CONTEXT_CHARS = 40
# Allowed digit counts for each kind of candidate, and the maximum number of digit groups.
CANDIDATE_DIGITS = {CARD: range(13, 20), PHONE: range(7, 16)}
MAX_DIGIT_GROUPS = 7
MAX_MAILBOX_CHARS = 64

# Keywords that precede each kind of PII, or a non-PII number, in English, German, French and
# Spanish.
CONTEXT_KEYWORDS = {
    "email": "email e-mail mail contact write kontakt courriel correo".split(),
    "ip": "ip host server client address gateway adresse servidor".split(),
    "card": "card visa mastercard amex credit debit kreditkarte carte tarjeta".split(),
    "phone": "phone tel call mobile fax telefon handy téléphone teléfono móvil".split(),
    "other": """order invoice tracking serial isbn ean sku id ref version release section chapter
        total price bestellung rechnung commande facture pedido factura""".split(),
}
UNITS = "usd eur euros dollars km kg ms bytes".split()

_MAILBOX_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_RE = re.compile(r"@(?:[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DIGIT_GROUP_RE = re.compile("[0-9]+")
_SEPARATOR_RE = re.compile(r"[ \xa0./-]|\)[ .-]?|[ .-]?\(| [-/] |\[\.\]")
_AT_RE = re.compile(r"@|[\[({<]at[\])}>]| at ", re.IGNORECASE)
_DOT_PATTERN = r"(?:\.| ?[\[({<](?:dot|\.)[\])}>] ?| dot )"
_LOOSE_DOMAIN_RE = re.compile(
    rf" ?[\w-]{{1,63}}+(?:{_DOT_PATTERN}[\w-]{{1,63}}+){{1,8}}", re.IGNORECASE
)
_REVERSED_MAILBOX_RE = re.compile(r" ?[\w.%+-]*\w")
_IPV6_GROUPS_RE = re.compile(r":[0-9a-fA-F]{0,4}+(?::[0-9a-fA-F]{0,4}+)++")

_OCTET_PATTERN = "(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Count features: the number of matches of each pattern in a candidate.
FORMAT_COUNTS = {
    "length": ".",
    "digits": "[0-9]",
    "digit_groups": "[0-9]+",
    "letters": r"\pL",
    "spaces": r"\pZ",
    "dots": r"\.",
    "hyphens": "-",
    "slashes": "/",
    "colons": ":",
    "brackets": r"[()\[\]{}<>]",
    "at_signs": "@",
}
# Boolean features: whether a pattern occurs in a candidate, or in the text before or after it.
FORMAT_FLAGS = {
    "country_code": r"^(\+|00)",
    "trunk_prefix": r"^\(?0",
    "subscriber_number": r"(^|\D)\d{3}\D\d{4}$",
    "pairs": r"(\D\d\d){4}$",
    "fours": r"^\d{4}(\D\d{4}){3}|^\d{4}\D\d{6}\D\d{5}$",
    "thousands": r"^\d{1,3}(\D\d{3})+$",
    "fraction": r"^\d+\.\d+$",
    "date": r"(19|20)\d\d[./-](\d\d?[./-]\d|(19|20)\d\d$)|^\d\d?[./-]\d\d?[./-](19|20)\d\d",
    "octets": rf"^{_OCTET_PATTERN}(\D+{_OCTET_PATTERN}){{3}}$",
    "elision": "::",
    "top_level_domain": r"\PL\pL{2,12}$",
    "file_name": r"(?i)\.(png|jpe?g|gif|svg|webp|js|css)$",
}
BEFORE_FLAGS = {
    "within_word": r"[\pL\d]$",
    "within_code": r"[\pL\d][-/_:]$",
    "within_fraction": r"\d[.,]$",
    "after_number": r"[\d)] $",
    "after_currency": "[$€£#]$",
    **{
        f"{kind}_cue": rf"(?i)(^|\PL)({'|'.join(keywords)})(\PL\D{{0,12}})?$"
        for kind, keywords in CONTEXT_KEYWORDS.items()
    },
}
AFTER_FLAGS = {
    "before_letter": r"^[\pL\d]",
    "before_code": r"^[-/_:.,][\pL\d]",
    "before_number": r"^ \(?\d",
    "before_unit": rf"(?i)^ ?({'|'.join(UNITS)})(\PL|$)",
}
# Patterns in feature order. A saved model is valid only with the patterns it was trained on.
FEATURE_PATTERNS = [
    *(FORMAT_COUNTS | FORMAT_FLAGS | BEFORE_FLAGS | AFTER_FLAGS).values()
]


class Span(NamedTuple):
    """A text span whose ``kind`` is an index into ``PII_KINDS``."""

    kind: int
    start: int
    end: int


def rule_spans(text: str) -> Iterator[Span]:
    """Yield strict rule matches, leftmost first and non-overlapping within each kind.

    The rules match ASCII email addresses, four dot-separated octets, 16 to 19 digits that pass the
    Luhn check, and 8 to 15 digits after a plus sign. A match that fails validation is not retried.
    """
    min_start = 0
    for domain in _DOMAIN_RE.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_MAILBOX_CHARS))
        min_start = domain.start() + 1
        if start < domain.start() and domain.end() > min_start:
            min_start = domain.end()
            yield Span(EMAIL, start, min_start)
    for match in _IP_RE.finditer(text):
        if all(float(octet) <= 255 for octet in match[0].split(".")):
            yield Span(IP, *match.span())
    for match in _CARD_RE.finditer(text):
        if (
            len(match[0]) >= 16
            and 16 <= len(extract_digits(match[0])) <= 19
            and passes_luhn(match[0])
        ):
            yield Span(CARD, *match.span())
    for match in _PHONE_RE.finditer(text):
        if 8 <= len(extract_digits(match[0])) <= 15:
            yield Span(PHONE, *match.span())


def candidate_spans(text: str) -> Iterator[Span]:
    """Yield all candidate PII spans, including most rule matches."""
    yield from _find_email_candidates(text)
    yield from _find_number_candidates(text)
    for match in _IPV6_GROUPS_RE.finditer(text):
        prefix = text[max(match.start() - 4, 0) : match.start()]
        start = match.start() - len(prefix) + len(prefix.rstrip(string.hexdigits))
        yield Span(
            IP, start, match.end() - (match[0][-1] == ":" and match[0][-2] != ":")
        )


def extract_digits(value: str) -> str:
    """Return only the ASCII digits in a string."""
    return "".join(_DIGIT_GROUP_RE.findall(value))


def passes_luhn(value: str) -> bool:
    """Return whether the digits in ``value`` have a valid Luhn checksum."""
    digits = [int(digit) for digit in reversed(extract_digits(value))]
    return (
        sum(digits[::2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[1::2])
    ) % 10 == 0


def extract_span_features(candidates: Sequence[tuple[str, Span]]) -> np.ndarray:
    """Return one feature vector per ``(text, span)`` pair. The first feature is the PII kind."""
    values = [text[start:end] for text, (_, start, end) in candidates]
    before = [
        text[max(start - CONTEXT_CHARS, 0) : start]
        for text, (_, start, _) in candidates
    ]
    after = [text[end : end + CONTEXT_CHARS] for text, (_, _, end) in candidates]
    kinds = [span.kind for _, span in candidates]
    luhn_valid = [
        kind == CARD and passes_luhn(value) for kind, value in zip(kinds, values)
    ]
    values, before, after = (
        pa.array(texts, pa.string()) for texts in (values, before, after)
    )
    columns = [kinds, luhn_valid]
    columns += [
        pc.count_substring_regex(values, pattern) for pattern in FORMAT_COUNTS.values()
    ]
    for texts, flags in (
        (values, FORMAT_FLAGS),
        (before, BEFORE_FLAGS),
        (after, AFTER_FLAGS),
    ):
        columns += [
            pc.match_substring_regex(texts, pattern) for pattern in flags.values()
        ]
    features = np.column_stack([np.asarray(column, np.int32) for column in columns])
    return np.minimum(features, FEATURE_VALUES - 1).astype(np.uint8)


def _find_email_candidates(text: str) -> Iterator[Span]:
    """Yield email candidates in any script, including those obfuscated with ``at`` and ``dot``."""
    for at_match in _AT_RE.finditer(text):
        domain = _LOOSE_DOMAIN_RE.match(text, at_match.end())
        if domain and (not at_match[0].startswith(" ") or " dot " in domain[0].lower()):
            prefix = text[
                max(at_match.start() - MAX_MAILBOX_CHARS, 0) : at_match.start()
            ]
            if mailbox := _REVERSED_MAILBOX_RE.match(prefix[::-1]):
                yield Span(EMAIL, at_match.start() - mailbox.end(), domain.end())


def _find_number_candidates(text: str) -> Iterator[Span]:
    """Yield each sequence of digit groups with a valid length for an IP, card or phone number.

    Card and phone numbers must start and end at whitespace or at a boundary of the sequence.
    """
    groups: deque[tuple[int, int, str]] = deque(maxlen=MAX_DIGIT_GROUPS)
    end = 0
    for group in _DIGIT_GROUP_RE.finditer(text):
        separator = text[end : group.start()] if group.start() - end <= 3 else ""
        is_continuation = bool(groups) and bool(_SEPARATOR_RE.fullmatch(separator))
        if not is_continuation or separator[0].isspace():
            yield from _find_numbers_ending_at(text, groups, end)
        if not is_continuation:
            groups.clear()
        groups.append(
            (group.start(), len(group[0]), separator if is_continuation else " ")
        )
        end = group.end()
        if len(groups) >= 4 and all(groups[i][2] in (".", "[.]") for i in (-1, -2, -3)):
            yield Span(IP, groups[-4][0], end)
    yield from _find_numbers_ending_at(text, groups, end)


def _find_numbers_ending_at(
    text: str, groups: Sequence[tuple[int, int, str]], end: int
) -> Iterator[Span]:
    """Yield card and phone candidates ending at the last ``(start, length, separator)`` group."""
    digit_count = 0
    for start, length, separator in reversed(groups):
        digit_count += length
        if separator[0].isspace():
            start -= text.endswith("+", 0, start)
            start -= text.endswith("(", 0, start) and ")" in text[start:end]
            for kind, allowed_counts in CANDIDATE_DIGITS.items():
                if digit_count in allowed_counts:
                    yield Span(kind, start, end)
