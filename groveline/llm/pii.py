"""PII detection and redaction using gradient-boosted trees over candidate spans.

Well-formed email addresses, IP addresses, card numbers and international phone numbers are always
treated as PII. In addition, permissive patterns generate overlapping candidate spans, which the
model scores by format and context. Scores are calibrated on held-out examples, which are also used
to select a threshold per PII kind that meets the target precision. The trees are trained with MLlib
and shipped to the executors, where a single task scans, scores and redacts each text, so the corpus
is never shuffled.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from groveline.functions.arrays import make_slices
from groveline.llm.documents import text_or_empty
from groveline.llm.pii_candidates import (
    PII_KINDS,
    PREFILTER_PATTERN,
    Span,
    find_base_spans,
    find_candidate_spans,
    features,
    iter_candidate_lines,
)
from groveline.llm.staging import materialise
from groveline.llm.text_arrays import iter_chunks
from groveline.sources.storage import new_scratch_path

_RESULT_SCHEMA = (
    "doc_id BIGINT, "
    "spans ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, probability: DOUBLE>>, "
    "redacted STRING"
)
_CHUNK_BYTES = 1 << 20
_CANDIDATE_BATCH_SIZE = 8192
_TRAINING_TASKS = 4


@dataclass(frozen=True)
class Detector:
    """A fitted PII model: boosted trees, a calibration curve and a threshold per PII kind.

    Each tree is a list of ``[feature, split_threshold, left, right, value]`` nodes. Leaves have no
    children.
    """

    trees: list[list[list[float]]]
    margins: list[float]
    probabilities: list[float]
    thresholds: dict[str, float]

    def probability(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the calibrated PII probability for each row of candidate features."""
        margin = np.zeros(len(feature_matrix))
        for tree in map(np.array, self.trees):
            feature, _, left, right, _ = tree.T.astype(np.int64)
            current_nodes = np.zeros(len(feature_matrix), np.int64)
            while len(active_rows := np.flatnonzero(left[current_nodes] >= 0)):
                nodes = current_nodes[active_rows]
                go_left = feature_matrix[active_rows, feature[nodes]] <= tree[nodes, 1]
                current_nodes[active_rows] = np.where(
                    go_left, left[nodes], right[nodes]
                )
            margin += tree[current_nodes, 4]
        return np.interp(margin, self.margins, self.probabilities)

    def to_json(self) -> str:
        """Serialise the detector to a JSON string."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, json_str: str) -> "Detector":
        """Deserialise a detector from the output of ``to_json``."""
        return cls(**json.loads(json_str))


def fit_detector(
    examples: DataFrame,
    precision: float = 0.98,
    max_candidates: int = 200_000,
    n_trees: int = 20,
    seed: int = 42,
) -> Detector:
    """Fit a detector on rows of ``text`` with complete ground-truth ``spans``.

    ``generate_synthetic_examples`` produces suitable input. Lines are randomly sampled to give at
    most about ``max_candidates`` candidates. A quarter of the sample is held out to calibrate the
    scores and select thresholds that meet ``precision``. Thresholds are never below 0.5.
    """
    schema = "kind STRING, features ARRAY<DOUBLE>, label DOUBLE, line STRING"
    labelled = examples.select(text_or_empty().alias("text"), "spans").mapInArrow(
        _label_candidates, schema
    )
    hashed = materialise(
        labelled.withColumn("lot", F.xxhash64(F.lit(seed), "line")).drop("line")
    )
    sample = hashed.where(f"xxhash64(lot) % {hashed.count() // max_candidates + 1} = 0")
    # MLlib samples rows by position, so fix the partitioning and order for reproducibility.
    sample = sample.repartitionById(_TRAINING_TASKS, F.hash("lot"))
    sample = sample.sortWithinPartitions("lot", "features", "label")
    sample = sample.withColumn("features", array_to_vector("features"))
    training = sample.where("lot % 4 != 0")
    held_out = sample.where("lot % 4 = 0")
    if training.isEmpty() or held_out.isEmpty():
        raise ValueError("the examples hold too few candidates to fit a detector")

    classifier = GBTClassifier(maxIter=n_trees, maxDepth=6, stepSize=0.3, seed=seed)
    model = classifier.fit(training)
    margin = vector_to_array("rawPrediction")[1].alias("margin")
    scored = materialise(model.transform(held_out).select("kind", "label", margin))
    calibrator = IsotonicRegression(featuresCol="margin").fit(scored)
    calibrated = calibrator.transform(scored).toArrow()
    thresholds = {
        kind: _select_threshold(calibrated.filter(pc.field("kind") == kind), precision)
        for kind in PII_KINDS
    }
    return Detector(
        _extract_trees(model, examples),
        calibrator.boundaries.tolist(),
        calibrator.predictions.tolist(),
        thresholds,
    )


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """Return ``doc_id``, the detected PII ``spans`` and the ``redacted`` text for each row.

    Spans use code point offsets and are sorted by start, then kind. Base (rule-based) spans have a
    null ``probability`` and may overlap. When accepted candidates overlap, the most probable is
    kept, with ties broken by longest span, then earliest. Each group of overlapping spans is
    replaced by a placeholder such as ``[PHONE]``.

    Null texts are treated as empty, and long texts are not truncated. Each row is processed on its
    text alone, so duplicate rows and null IDs pass through. Empty input produces empty output.
    Other columns are ignored.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RESULT_SCHEMA))

    def redact_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
            prefilter_mask = pc.match_substring_regex(chunk["text"], PREFILTER_PATTERN)
            texts = chunk["text"].filter(prefilter_mask).to_pylist()
            detections = _detect_spans(texts, detector)
            masked = pa.array(map(_mask_spans, texts, detections), chunk["text"].type)
            detections_iter = iter(detections)
            spans = [
                next(detections_iter) if matched else []
                for matched in prefilter_mask.to_pylist()
            ]
            redacted = pc.replace_with_mask(chunk["text"], prefilter_mask, masked)
            yield pa.record_batch([chunk["doc_id"], spans, redacted], schema)

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(redact_batches, _RESULT_SCHEMA)


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
        rows = []
        for example in chunk.to_pylist():
            true_spans = {
                (span["kind"], span["start"], span["end"])
                for span in example["spans"] or []
            }
            for offset, line in iter_candidate_lines(example["text"]):
                for span in find_candidate_spans(line, find_base_spans(line)):
                    kind = PII_KINDS[span.kind]
                    label = float(
                        (kind, offset + span.start, offset + span.end) in true_spans
                    )
                    rows.append(
                        dict(
                            kind=kind,
                            features=features(line, span),
                            label=label,
                            line=line,
                        )
                    )
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _select_threshold(held_out: pa.Table, precision: float) -> float:
    """Return the lowest threshold (at least 0.5) that meets ``precision``, or 1.0 if none does."""
    probabilities = held_out["prediction"].to_numpy()
    labels = held_out["label"].to_numpy()
    for threshold in np.unique(np.maximum(probabilities, 0.5)):
        accepted = labels[probabilities >= threshold]
        if accepted.sum() >= precision * len(accepted):
            return float(threshold)
    return 1.0


def _extract_trees(
    model: GBTClassificationModel, examples: DataFrame
) -> list[list[list[float]]]:
    """Save the model and read back its tree nodes, which MLlib exposes only in a saved model."""
    spark = examples.sparkSession
    path = new_scratch_path(spark, "pii-trees")
    model.save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    trees = [[] for _ in model.treeWeights]
    weights = model.treeWeights
    for node in sorted(nodes, key=lambda node: node.id):
        split_threshold = (node.split.leftCategoriesOrThreshold or [0.0])[0]
        value = node.prediction * weights[node.treeID]
        trees[node.treeID].append(
            [
                node.split.featureIndex,
                split_threshold,
                node.leftChild,
                node.rightChild,
                value,
            ]
        )
    return trees


def _detect_spans(texts: list[str], detector: Detector) -> list[list[tuple]]:
    """Return each text's PII spans as ``(kind, start, end, probability)`` tuples."""
    detections: list[list[tuple[Span, float | None]]] = [[] for _ in texts]
    candidates = []
    for row_index, text in enumerate(texts):
        for offset, line in iter_candidate_lines(text):
            base_spans, covered = find_base_spans(line), bytearray(len(line))
            detections[row_index] += [
                (_shift_span(span, offset), None) for span in base_spans
            ]
            candidates += [
                (line, span, covered, row_index, offset)
                for span in find_candidate_spans(line, base_spans)
            ]

    accepted = []
    for batch_slice in make_slices(len(candidates), _CANDIDATE_BATCH_SIZE):
        feature_matrix = np.array(
            [features(line, span) for line, span, *_ in candidates[batch_slice]]
        )
        for prob, (_, span, *line_info) in zip(
            detector.probability(feature_matrix).tolist(), candidates[batch_slice]
        ):
            if prob >= detector.thresholds[PII_KINDS[span.kind]]:
                accepted.append((prob, span, *line_info))
    accepted.sort(key=lambda item: (-item[0], item[1].start - item[1].end))
    for prob, span, covered, row_index, offset in accepted:
        if 1 not in covered[span.start : span.end]:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
            detections[row_index].append((_shift_span(span, offset), prob))
    return [
        [
            (PII_KINDS[span.kind], span.start, span.end, prob)
            for span, prob in sorted(spans)
        ]
        for spans in detections
    ]


def _shift_span(span: Span, offset: int) -> Span:
    return Span(span.start + offset, span.kind, span.end + offset)


def _mask_spans(whole: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += whole[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, whole[cursor:]])
