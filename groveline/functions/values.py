"""Expressions for scalar values and feature vectors.

Expressions that span all features are built as SQL strings, which takes one JVM call instead of
several hundred.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from groveline.schema import CLASSES, FEATURES

INTEGER_LABEL_LIMIT = 1_000_000_000


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def array_of(expressions: Iterable[str]) -> Column:
    """Build an array column from SQL expressions."""
    return F.expr(f"array({', '.join(expressions)})")


def string_array(values: Iterable[str]) -> Column:
    """Build an array column of string literals."""
    return array_of(map(literal, values))


def finite_or_null(value: Column) -> Column:
    """Return the value, or null if it is missing (null, NaN or infinite)."""
    return F.when(F.abs(value) < math.inf, value)


def finite_or_null_sql(expression: str) -> str:
    """Build the SQL string equivalent of ``finite_or_null``."""
    return f"if(abs(double({expression})) < double('inf'), {expression}, NULL)"


def is_integer_sql(value: str, limit: int = INTEGER_LABEL_LIMIT) -> str:
    """Check that the value is an integer with magnitude below the label limit. Never null."""
    return f"coalesce(abs({value}) < {limit} AND {value} = rint({value}), false)"


def is_known_class(label: str) -> Column:
    """Check whether the named column contains a known class. Never null."""
    return F.expr(
        f"{label} IS NOT NULL AND {label} >= {CLASSES[0]} AND {label} <= {CLASSES[-1]}"
    )


def raw_vector(features: Sequence[str] = FEATURES) -> Column:
    """Assemble the feature columns into an array of doubles, preserving NaN and infinities."""
    return array_of(f"double({quoted(name)})" for name in features)


def feature_vector(features: Sequence[str] = FEATURES) -> Column:
    """Assemble the feature columns into an array of doubles, with null for missing values."""
    return array_of(finite_or_null_sql(f"double({quoted(name)})") for name in features)


def random_key_sql(row_id: str, seed: int) -> str:
    """Hash the seed and row id to a uniform 64-bit key that is independent of partitioning.

    XXH64 is a bijection on 64-bit integers, so distinct ids never collide.
    """
    return f"xxhash64({seed}, bigint({row_id}))"
