"""SQL expression builders for strict validation with Spark's JSON parser.

This module works around three ways in which ``from_json`` is too permissive:

- It ignores trailing content after the first value. ``parse_strict`` wraps the text between two
  sentinel keys of an outer object, and ``is_single_value`` checks that parsing reached the second.
- It coerces strings such as ``"NaN"`` to numbers. ``mark_strings`` prevents this by prefixing
  every string, including field names, with ``STRING_MARKER``.
- It accepts spellings of infinity other than ``Infinity`` and ``-Infinity``.
  ``has_nonstandard_infinity`` detects these.

Arguments and return values are SQL expressions, except for names and schemas.
"""

import re
import uuid

from groveline.functions.values import literal

STRING_MARKER = "~"
NONSTANDARD_INFINITIES = ("INF", "+Infinity")

_FROM_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'error')"
)
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_EMPTY_CONTAINER_PATTERN = r"\A[\[{]\s*[\]}]\z"
# The sentinel keys are random so that the input cannot spoof them.
_BEFORE = uuid.uuid4().hex
_AFTER = uuid.uuid4().hex


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body`` so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def parse(text: str, schema: str) -> str:
    """Parse the first JSON value in the text with the given schema."""
    return f"from_json({text}, {literal(schema)}, {_FROM_JSON_OPTIONS})"


def parse_strict(text: str, schema: str) -> str:
    """Parse the entire text for use with ``is_single_value`` and ``get_parsed_value``."""
    wrapped = f"""concat('{{"parts":{{"{_BEFORE}":', {text}, ',"{_AFTER}":null}}}}')"""
    return parse(wrapped, f"parts MAP<STRING, {schema}>, error STRING")


def is_single_value(parsed: str) -> str:
    """Check that the input was exactly one JSON value matching the requested schema."""
    expected_keys = f"array('{_BEFORE}', '{_AFTER}')"
    return f"({parsed}.error IS NULL AND map_keys({parsed}.parts) <=> {expected_keys})"


def get_parsed_value(parsed: str) -> str:
    """Extract the value from a ``parse_strict`` result."""
    return f"{parsed}.parts['{_BEFORE}']"


def is_empty(parsed: str) -> str:
    """Check whether text strictly parsed as ``STRING`` is ``null``, ``[]`` or ``{}``."""
    return f"coalesce({get_parsed_value(parsed)} RLIKE {literal(_EMPTY_CONTAINER_PATTERN)}, true)"


def mark_strings(text: str) -> str:
    """Insert ``STRING_MARKER`` after the opening quote of every JSON string."""
    return (
        f"""regexp_replace({text}, {literal(_STRING_PATTERN)}, '"{STRING_MARKER}$1"')"""
    )


def has_nonstandard_infinity(text: str) -> str:
    """Check whether any of ``NONSTANDARD_INFINITIES`` appears outside a JSON string."""
    pattern = "|".join(map(re.escape, NONSTANDARD_INFINITIES))
    return f"regexp_replace({text}, {literal(_STRING_PATTERN)}, '') RLIKE {literal(pattern)}"
