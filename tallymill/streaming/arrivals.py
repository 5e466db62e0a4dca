"""Stream files from a landing zone and process each micro-batch exactly once.

These jobs must never drop late data, so they cannot use watermarks to evict state. State is kept
in stored tables instead, where a batch reads and rewrites only the affected partitions. The batch
ID is committed atomically with the data, so a batch that is replayed after a failure is skipped.
The checkpoint is stored next to the tables, in ``<output>/checkpoint``.
"""

from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallymill.runtime import filesystem
from tallymill.runtime.workspace import cached
from tallymill.schemas import Schema, to_ddl
from tallymill.sources.csv_files import csv_stream
from tallymill.sources.stored_table import LoadId

FILE_FORMATS = ("csv", "parquet", "text")


@dataclass(frozen=True)
class LandingZone:
    """A source folder into which completed files are moved, with its read and trigger options.

    ``poll_every`` is the trigger interval, such as '1 minute'. Without it, a job processes the
    available files and stops. Set ``single_line`` if no CSV cell contains a line break, so that
    large files can be split.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"
    files_per_batch: int | None = None
    poll_every: str | None = None
    single_line: bool = False

    def read(self, schema: Schema) -> DataFrame:
        """Return a streaming DataFrame over the folder and its subfolders."""
        if self.file_format not in FILE_FORMATS:
            raise ValueError(f"the file format must be one of {FILE_FORMATS}")
        reader = self.spark.readStream.option("recursiveFileLookup", "true")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if self.file_format == "csv":
            return csv_stream(reader, self.folder, schema, self.single_line)
        return reader.load(self.folder, self.file_format, to_ddl(schema))

    def start(self, writer: DataStreamWriter, output: str) -> StreamingQuery:
        """Start a query, or resume it from the checkpoint under ``output``."""
        trigger_options = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        checkpoint = filesystem.join(output, "checkpoint")
        existing_paths = [
            entry.path for entry in filesystem.list_folder(self.spark, output)
        ]
        # Without the checkpoint, batch IDs would restart and new files would be skipped as replays.
        if existing_paths and checkpoint not in existing_paths:
            raise ValueError(
                f"{output} holds results but no saved progress; use a new folder"
            )
        return (
            writer.trigger(**trigger_options)
            .option("checkpointLocation", checkpoint)
            .start()
        )

    def for_each_batch(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, LoadId], None],
        output: str,
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` with each micro-batch and its load ID."""

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Reading Parquet twice is cheaper than caching it; parsing text twice is not.
            with nullcontext() if self.file_format == "parquet" else cached(batch_df):
                process_batch(batch_df, LoadId("stream", batch_id))

        return self.start(stream_df.writeStream.foreachBatch(handle_batch), output)
