"""JSON message formats for the three topics, decoded and encoded inside the JVM.

Decoding has a fast path and a slow path. The fast path parses a payload once with its exact schema
and accepts it if the result is unambiguous, which covers nearly all traffic. Other payloads fall
back to the slow path, which can classify arbitrary bytes at several times the cost.

Both paths first normalise the payload to a struct of ``items`` and ``labels``.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from groveline.functions import strict_json
from groveline.functions.strict_json import (
    STRING_MARKER,
    is_single_value,
    let,
    parse,
    parse_strict,
)
from groveline.functions.values import (
    INTEGER_LABEL_LIMIT,
    is_integer_sql,
    literal,
    quoted,
)
from groveline.schema import (
    FEATURES,
    PROCESSED_TOPIC,
    RAW_TOPIC,
    RESULT_TOPIC,
    WIRE_LABEL,
)

WELL_FORMED = "well_formed"
EMPTY = "empty"
UNDECODABLE = "undecodable"
SCHEMA_MISMATCH = "misshapen"
ERROR_STATUSES = (UNDECODABLE, SCHEMA_MISMATCH)


@dataclass(frozen=True)
class MessageFormat(ABC):
    """Base format that decodes a message into item and label arrays, with one entry per sample."""

    features: tuple[str, ...] = FEATURES
    # Label field name in raw records, and the exclusive bound on a label's absolute value.
    label: str = WIRE_LABEL
    label_limit: int = INTEGER_LABEL_LIMIT

    # Name and type of the decoded column that holds the items.
    items = ""
    _items_type = "ARRAY<ARRAY<DOUBLE>>"
    # Substrings that could cause the fast path to accept an invalid payload.
    _doubtful = strict_json.NONSTANDARD_INFINITIES

    def decode(self, payload_col: str) -> Column:
        """Decode the named binary column into a struct of ``status``, the items and ``y_true``.

        Both arrays are null unless the payload is well-formed.
        """
        payload = quoted(payload_col)
        result_sql = f"""CASE
            WHEN {self._is_regular("lists")} THEN {self._accept("lists")}
            ELSE {self._thorough_verdict(f"string({payload})")}
        END"""
        return F.expr(let("lists", self._quick_lists(payload), result_sql))

    def _quick_lists(self, payload: str) -> str:
        """Build fast-path SQL returning the arrays on an exact schema match, and null otherwise."""
        text = f"string({payload})"
        conditions = [is_single_value("parsed"), f"is_valid_utf8({text})"]
        conditions += [
            f"NOT contains({payload}, binary({literal(token)}))"
            for token in self._doubtful
        ]
        arrays = self._typed_lists(strict_json.get_parsed_value("parsed"))
        guarded_arrays = f"if({' AND '.join(conditions)}, {arrays}, NULL)"
        return let("parsed", parse_strict(text, self._json_type()), guarded_arrays)

    def _thorough_verdict(self, text: str) -> str:
        result_sql = f"""CASE
            WHEN NOT ({is_single_value("outline")} AND is_valid_utf8({text}))
                OR {strict_json.has_nonstandard_infinity("marked")}
                THEN {self._reject(UNDECODABLE)}
            WHEN {strict_json.is_empty("outline")}
                OR size(found.items) = 0 AND size(found.labels) = 0
                THEN {self._reject(EMPTY)}
            WHEN {self._is_valid("found")} THEN {self._accept("found")}
            ELSE {self._reject(SCHEMA_MISMATCH)}
        END"""
        with_arrays = let("found", self._marked_lists("marked"), result_sql)
        with_strict_parse = let(
            "outline", parse_strict("marked", "STRING"), with_arrays
        )
        return let("marked", strict_json.mark_strings(text), with_strict_parse)

    def _is_valid(self, arrays: str) -> str:
        is_valid_label = is_integer_sql("label", self.label_limit)
        return f"""{_has_matching_lengths_sql(arrays)} AND forall({arrays}.labels, label -> {is_valid_label})
            AND forall({arrays}.items, item -> {self._is_item("item")})"""

    def _is_regular(self, arrays: str) -> str:
        """Build the fast-path equivalent of the ``_is_valid`` predicate."""
        return self._is_valid(arrays)

    def _is_item(self, item: str) -> str:
        return f"{item} IS NOT NULL AND size({item}) = {len(self.features)}"

    def _accept(self, arrays: str) -> str:
        return self._verdict(WELL_FORMED, f"{arrays}.items", f"{arrays}.labels")

    def _reject(self, status: str) -> str:
        return self._verdict(status, "NULL", "NULL")

    def _verdict(self, status: str, items: str, labels: str) -> str:
        return f"""struct('{status}' AS status, CAST({items} AS {self._items_type}) AS {self.items},
            CAST({labels} AS ARRAY<BIGINT>) AS y_true)"""

    @abstractmethod
    def _json_type(self) -> str:
        """Return the expected payload schema as a DDL string."""

    @abstractmethod
    def _typed_lists(self, parsed: str) -> str:
        """Extract ``items`` and ``labels`` from a payload parsed as ``_json_type``."""

    @abstractmethod
    def _marked_lists(self, marked_json: str) -> str:
        """Extract ``items`` and ``labels`` from arbitrary JSON processed by ``mark_strings``."""


class RawFormat(MessageFormat):
    """A JSON array with one object per sample. Non-numeric features are treated as missing."""

    items = "features"

    def _json_type(self, field_type: str = "DOUBLE", prefix: str = "") -> str:
        fields = (
            f"{quoted(prefix + name)} {field_type}"
            for name in (*self.features, self.label)
        )
        return f"ARRAY<STRUCT<{', '.join(fields)}>>"

    def _typed_lists(self, parsed: str, prefix: str = "") -> str:
        feature_fields = ", ".join(
            f"record.{quoted(prefix + name)}" for name in self.features
        )
        vectors = f"transform({parsed}, record -> array({feature_fields}))"
        return f"struct({vectors} AS items, {parsed}.{quoted(prefix + self.label)} AS labels)"

    def _marked_lists(self, marked_json: str) -> str:
        records = parse(marked_json, self._json_type("STRING", STRING_MARKER))
        string_arrays = let(
            "records", records, self._typed_lists("records", STRING_MARKER)
        )
        return f"try_cast({string_arrays} AS STRUCT<items {self._items_type}, labels ARRAY<DOUBLE>>)"


class _TwoListFormat(MessageFormat):
    """A JSON object with two array fields: the one named by ``items``, and ``y_true``."""

    _sent_items_type = "ARRAY<ARRAY<DOUBLE>>"

    def encode(self, items_json: Column, labels: Column) -> Column:
        """Build a binary payload from JSON-serialised items and their labels."""
        prefix = F.lit(f'{{"{self.items}":')
        labels_key = F.lit(',"y_true":')
        return F.concat(
            prefix, items_json, labels_key, F.to_json(labels), F.lit("}")
        ).cast("binary")

    def _json_type(self) -> str:
        return f"STRUCT<{self.items} {self._sent_items_type}, y_true ARRAY<DOUBLE>>"

    def _typed_lists(self, parsed: str) -> str:
        return f"struct({parsed}.{self.items} AS items, {parsed}.y_true AS labels)"

    def _marked_lists(self, marked_json: str) -> str:
        # Parse fields as strings first, so a duplicate key takes its last value regardless of type.
        items_field = quoted(STRING_MARKER + self.items)
        labels_field = quoted(STRING_MARKER + "y_true")
        return let(
            "texts",
            parse(marked_json, f"{items_field} STRING, {labels_field} STRING"),
            f"""struct({parse(f"texts.{items_field}", self._sent_items_type)} AS items,
                {parse(f"texts.{labels_field}", "ARRAY<DOUBLE>")} AS labels)""",
        )


class ProcessedFormat(_TwoListFormat):
    """Standardised feature vectors, which may contain nulls, and their labels."""

    items = "normalized_features"
    _doubtful = ("INF", "Infinity", 'NaN"', r"\u")


class ResultFormat(_TwoListFormat):
    """Predicted labels and true labels."""

    items = "y_pred"
    _items_type = "ARRAY<BIGINT>"
    _sent_items_type = "ARRAY<DOUBLE>"
    _doubtful = (*strict_json.NONSTANDARD_INFINITIES, "null")

    def _json_type(self) -> str:
        return "STRUCT<y_pred ARRAY<SMALLINT>, y_true ARRAY<SMALLINT>>"

    def _is_item(self, item: str) -> str:
        return is_integer_sql(item)

    def _is_regular(self, arrays: str) -> str:
        # Parsing as SMALLINT has already validated the values, so only check the lengths.
        return _has_matching_lengths_sql(arrays)


RAW = RawFormat()
PROCESSED = ProcessedFormat()
RESULT = ResultFormat()
TOPIC_FORMATS = {RAW_TOPIC: RAW, PROCESSED_TOPIC: PROCESSED, RESULT_TOPIC: RESULT}


def to_payload(value: Column) -> Column:
    """Serialise a struct or array as UTF-8 JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"}).cast("binary")


def _has_matching_lengths_sql(arrays: str) -> str:
    return f"size({arrays}.labels) > 0 AND size({arrays}.items) = size({arrays}.labels)"
