"""Column names, schemas and constants shared by all jobs."""

from collections.abc import Iterable

NUMERIC_FEATURES = (
    "elevation",
    "aspect",
    "slope",
    "water_dist",
    "water_rise",
    "road_dist",
    "shade_morning",
    "shade_noon",
    "shade_evening",
    "fire_dist",
)
ONE_HOT_GROUPS = {
    "area": tuple(f"area_{number}" for number in range(1, 5)),
    "soil": tuple(f"soil_{number:02d}" for number in range(1, 41)),
}
FEATURES = NUMERIC_FEATURES + ONE_HOT_GROUPS["area"] + ONE_HOT_GROUPS["soil"]
CLASSES = tuple(range(1, 8))
# Names of classes 1 to 7 in the public forest cover type dataset, for data without a lookup table.
CLASS_NAMES = (
    "Spruce/Fir",
    "Lodgepole Pine",
    "Ponderosa Pine",
    "Cottonwood/Willow",
    "Aspen",
    "Douglas-fir",
    "Krummholz",
)

# Tables use LABEL; CSV headers and JSON messages use WIRE_LABEL.
LABEL = "cover_type"
WIRE_LABEL = "Cover_Type"

# Headers of the index column that DataFrame libraries write to CSV files.
INDEX_HEADERS = ("", "Unnamed: 0")

# Topics, in pipeline order.
RAW_TOPIC = "raw_data"
PROCESSED_TOPIC = "processed_data"
RESULT_TOPIC = "ml_results"
TOPIC_PARTITIONS = 3

MESSAGE_ID_COLUMNS = ("partition_no", "msg_offset")
LINE_ID_COLUMNS = ("file_name", "line_no")
DEFAULT_BATCH_SIZE = 32
DEFAULT_SEED = 42

FEATURE_SCHEMA = ", ".join(
    f"{name} {'DOUBLE' if name in NUMERIC_FEATURES else 'INT'}" for name in FEATURES
)
DELIVERY_SCHEMA = "partition_no INT, msg_offset BIGINT, msg_key STRING, sent_at TIMESTAMP_NTZ, payload BINARY"
HEADERS_TYPE = "MAP<STRING, STRING>"
TREE_SCHEMA = (
    "tree_id BIGINT, split_features ARRAY<INT>, split_borders ARRAY<DOUBLE>, "
    "leaf_values ARRAY<DOUBLE>"
)

# Spark's CSV reader names the first column "_c0" if it has no header.
_NON_FEATURE_COLUMNS = {
    "row_id",
    "producer_id",
    *LINE_ID_COLUMNS,
    LABEL,
    WIRE_LABEL,
    "_c0",
    *INDEX_HEADERS,
}


def get_feature_columns(columns: Iterable[str]) -> tuple[str, ...]:
    """Return a labelled table's feature columns, excluding ID, index and label columns."""
    return tuple(name for name in columns if name not in _NON_FEATURE_COLUMNS)
