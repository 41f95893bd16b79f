"""Rule-based PII matching, candidate span generation and feature extraction.

Offsets are in code points and end-exclusive. Spans never cross a line break.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban")

# Keywords that typically precede each PII kind, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact", "write to", "courriel", "correo"),
    "ip": ("ip", "host", "client", "server", "address", "login from"),
    "card": ("card", "visa", "mastercard", "amex", "kreditkarte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
}
# Keywords that typically precede a non-personal identifier.
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "isbn",
    "sku",
    "serial",
    "tracking",
    "ticket",
    "ref",
    "part",
    "model",
    "version",
    "build",
    "total",
    "timestamp",
    "bestellung",
    "commande",
    "pedido",
)
_CONTEXT_CHARS = 32


class Span(NamedTuple):
    """A text span that sorts by start, then by the index of its kind in ``PII_KINDS``."""

    start: int
    kind: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Return whether a card number has a valid Luhn check digit."""
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def iban_checksum(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN without spaces. It is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def _has_valid_octets(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in re.findall("[0-9]+", value))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    return 12 <= len(digits := _extract_digits(value)) <= 19 and passes_luhn(digits)


# (pattern, validator) pairs for well-formed values, which are treated as PII without model scoring.
# A trailing regex alternative consumes runs in which no match can start, keeping the scan linear.
_BASE_RULES = {
    "email": (
        re.compile(
            r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
        ),
        lambda value: True,
    ),
    "ip": (re.compile(r"([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+)|[0-9]+"), _has_valid_octets),
    "card": (re.compile(r"([0-9](?:[ -]?[0-9])++)"), _is_card_number),
    "phone": (
        re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
}
BASE_KINDS = tuple(_BASE_RULES)

_AT_PATTERN = r"(?: ?@ ?| ?[(\[](?:at|AT)[)\]] ?| (?:at|AT) )"
_DOT_PATTERN = r"(?:\.| ?[(\[](?:dot|DOT|\.)[)\]] ?| (?:dot|DOT) )"
# Permissive patterns for each PII kind. Each is tried at every word start, so matches can overlap.
_CANDIDATE_PATTERNS = (
    (
        "email",
        rf"\w[\w%+-]{{0,40}}(?:{_DOT_PATTERN}[\w-]{{1,30}}){{0,2}}{_AT_PATTERN}(?:[\w-]{{1,40}}{_DOT_PATTERN}){{1,3}}"
        r"[^\W\d_]{2,12}",
    ),
    ("ip", rf"[0-9]{{1,3}}(?:{_DOT_PATTERN}[0-9]{{1,3}}){{3}}"),
    ("ip", r"[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}"),
    ("card", r"[0-9]{4}(?:[ .-]?[0-9]{4}){3}"),
    ("card", r"[0-9]{4}[ .-]?[0-9]{6}[ .-]?[0-9]{3,9}"),
    (
        "phone",
        r"(?:\+?[0-9]{1,3}[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[ ./-]?)[0-9]{3}[ .-]?[0-9]{4}",
    ),
    ("phone", r"(?:\(\+?[0-9]{2,5}\)|\+?[0-9]{2,5})(?:[ ./-][0-9]{2,8}){1,4}"),
    ("ssn", r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}"),
    ("iban", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?"),
)
# Only matching lines can contain a span: all base rules and candidate patterns need a digit, except
# for email addresses and letter-only IPv6 addresses. This regex works the same in Arrow and Python.
PREFILTER_PATTERN = (
    rf"[0-9@]|[(\[](?:at|AT)[)\]]| (?:at|AT) [^ ]+{_DOT_PATTERN}[^ ]|:[A-Fa-f]{{1,4}}:"
)
_CANDIDATE_MATCHERS = [
    (PII_KINDS.index(kind), re.compile(rf"(?<!\w)(?=({pattern})(?!\w))"))
    for kind, pattern in _CANDIDATE_PATTERNS
]
_KEYWORD_PATTERNS = [
    re.compile(rf"\b(?:{'|'.join(keywords)})\b")
    for keywords in (*map(CONTEXT_KEYWORDS.get, PII_KINDS), NON_PII_KEYWORDS)
]
_YEAR_OR_DATE_PATTERN = re.compile(r"(19|20)\d\d\D.*|\d\d?\D\d\d?\D(19|20)\d\d(\D.*)?")
_IBAN_PATTERN = re.compile("[A-Z]{2}[0-9]{2}[A-Z0-9]+")
# Matches text like "look at example.com", which only context distinguishes from an email address.
_AMBIGUOUS_EMAIL_PATTERN = re.compile(r"[\w.%+-]+ at [\w.-]+")


def iter_candidate_lines(text: str) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, line)`` for each line of the text that matches the PII prefilter."""
    offset = 0
    for line in text.split("\n"):
        if re.search(PREFILTER_PATTERN, line):
            yield offset, line
        offset += len(line) + 1


def find_base_spans(line: str) -> list[Span]:
    """Return each base rule's leftmost non-overlapping matches that pass validation."""
    return [
        Span(match.start(), PII_KINDS.index(kind), match.end())
        for kind, (pattern, is_valid) in _BASE_RULES.items()
        for match in pattern.finditer(line)
        if match[1] and is_valid(match[1])
    ]


def find_candidate_spans(line: str, base_spans: list[Span]) -> list[Span]:
    """Return sorted candidate spans, excluding those fully covered by ``base_spans``."""
    covered = bytearray(len(line))
    for start, _, end in base_spans:
        covered[start:end] = b"\1" * (end - start)
    candidates = {
        Span(match.start(), kind, match.end(1))
        for kind, pattern in _CANDIDATE_MATCHERS
        for match in pattern.finditer(line)
    }
    return sorted(span for span in candidates if 0 in covered[span.start : span.end])


def features(line: str, span: Span) -> list[float]:
    """Extract format and context features for a candidate span."""
    value = line[span.start : span.end]
    left_context = line[max(span.start - _CONTEXT_CHARS, 0) : span.start].lower()
    right_context = line[span.end : span.end + _CONTEXT_CHARS]
    digits = _extract_digits(value)
    compact = value.replace(" ", "")
    group_lengths = [len(group) for group in re.findall(r"[^\W_]+", value)]
    feature_values = (
        *(span.kind == kind for kind in range(len(PII_KINDS))),
        len(value),
        len(digits),
        len(set(digits)),
        int(digits[0]) if digits else -1,
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        *(
            value.count(separator)
            for separator in (" ", ".", "-", ":", "::", "(", "[", "@")
        ),
        value.lower().count(" dot "),
        bool(_AMBIGUOUS_EMAIL_PATTERN.fullmatch(value)),
        _is_card_number(value),
        _has_valid_octets(value),
        bool(_IBAN_PATTERN.fullmatch(compact)) and iban_checksum(compact) == 1,
        bool(_YEAR_OR_DATE_PATTERN.fullmatch(value)),
        bool(_KEYWORD_PATTERNS[span.kind].search(left_context)),
        bool(_KEYWORD_PATTERNS[-1].search(left_context)),
        bool(re.search(r"(\w[.:/,-]|[\])] ?| dot |::)$", left_context)),
        bool(re.search(r"(?<!\d)\d{1,6} $", left_context)),
        bool(re.match(r"[.:/,-]\w", right_context)),
        bool(re.match(r" \d{1,6}(?![\d.])", right_context)),
    )
    return [float(value) for value in feature_values]
