"""Publish CSV files to a topic as they arrive."""

from abc import abstractmethod
from collections.abc import Sequence
from pathlib import PurePosixPath
from urllib.parse import urlsplit

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from groveline.operators.batching import pack_batches
from groveline.operators.csv_parsing import (
    REJECTED_LINE_SCHEMA,
    parse_lines,
    rejected_lines,
    typed_rows,
)
from groveline.schema import FEATURES, LINE_ID_COLUMNS
from groveline.session import run_concurrently
from groveline.sources.csv_files import located_lines, number_lines
from groveline.sources.outputs import AppendTable
from groveline.sources.storage import Folder, checkpoint_rows
from groveline.sources.tables import TABLE_SCHEMAS
from groveline.sources.topics import Topic
from groveline.streaming.consumer import Consumer


class _FilePublisher(Consumer):
    """Publishes each new file's well-formed lines once, in batches keyed by file name.

    Malformed data lines go to ``quarantine``. Files must be added atomically, e.g. by a rename.
    The per-trigger limit is measured in files.
    """

    def __init__(
        self,
        input_dir: str,
        target: Topic,
        folder: str,
        features: Sequence[str] = FEATURES,
    ):
        super().__init__(target.spark, folder)
        self.features = features
        self.watched = Folder(self.spark, input_dir)
        self.target = target
        self.quarantine = AppendTable(
            self.spark, f"{folder}/quarantine", REJECTED_LINE_SCHEMA
        )

    @abstractmethod
    def _arrivals(self, max_files: int | None) -> DataFrame:
        """Return a stream of lines from new files."""

    def _numbered(self, lines: DataFrame) -> DataFrame:
        """Return a micro-batch's lines as ``file_name``, ``line_no`` and ``line``."""
        return lines

    def _writer(self, max_per_trigger: int | None) -> DataStreamWriter:
        return self._step_by_step(self._arrivals(max_per_trigger), self._publish)

    def _publish(self, lines: DataFrame, batch_id: int) -> None:
        parsed = checkpoint_rows(parse_lines(self._numbered(lines), self.features))
        rows = typed_rows(parsed, self.features).withColumnRenamed(
            "file_name", "msg_key"
        )
        batches = pack_batches(rows, ["line_no"], features=self.features)
        run_concurrently(
            lines.sparkSession,
            lambda: self.target.publish(batches, rows, self.step_name(batch_id)),
            lambda: self.quarantine.append(
                rejected_lines(parsed).hint("rebalance"), batch_id
            ),
        )


class CsvFolderPublisher(_FilePublisher):
    """Watches a folder of CSV files. A file is named by its path from there: ``mon/feed.csv``."""

    def _arrivals(self, max_files: int | None) -> DataFrame:
        return located_lines(self.watched.watch("text", "value STRING", max_files))

    def _numbered(self, lines: DataFrame) -> DataFrame:
        depth = len(
            PurePosixPath(urlsplit(self.watched.uri, allow_fragments=False).path).parts
        )
        relative_path = F.regexp_replace(
            "file_name", f"^[^/]*(//[^/]*)?([^/]*/){{1,{depth}}}", ""
        )
        decoded_path = F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
        return number_lines(lines).withColumn("file_name", decoded_path)


class LineTablePublisher(_FilePublisher):
    """Watches Parquet files of numbered CSV lines. All lines of a CSV file must arrive together."""

    def _arrivals(self, max_files: int | None) -> DataFrame:
        lines = self.watched.watch("parquet", TABLE_SCHEMAS["csv_lines"], max_files)
        return lines.repartition(*LINE_ID_COLUMNS)
