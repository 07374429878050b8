"""Base class for streaming jobs, handling the output directory, trigger and query lifecycle."""

from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from pricelake.cluster import new_scratch_path
from pricelake.sources.versions import VersionedFolder


class StreamJob:
    """A streaming job that stores checkpoints and tables under ``root`` or a new scratch path.

    With a trigger interval ``every``, such as ``"1 minute"``, it runs until stopped. Otherwise it
    processes the available data and exits. Restarting with the same root resumes from checkpoints.

    Spark may replay a micro-batch after a restart. Jobs therefore either use Spark's file sink,
    which skips replayed batches, or write idempotently.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, every: str | None = None
    ) -> None:
        self.spark = spark
        self.root = root or new_scratch_path(spark, type(self).__name__)
        self.tables = VersionedFolder(spark, f"{self.root}/tables")
        self.queries: list[StreamingQuery] = []
        self._trigger = {"processingTime": every} if every else {"availableNow": True}

    def wait(self) -> Self:
        """Block until the job ends. If one of its queries fails, stop the others and raise."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()
        return self

    def stop(self) -> None:
        """Stop all queries. The job can be restarted."""
        while self.queries:
            self.queries.pop().stop()

    def _start(self, name: str, writer: DataStreamWriter) -> Self:
        writer = writer.option("checkpointLocation", f"{self.root}/checkpoints/{name}")
        self.queries.append(writer.trigger(**self._trigger).start())
        return self

    def _append_to_files(
        self, name: str, stream: DataFrame, *partition_columns: str
    ) -> Self:
        writer = stream.writeStream.format("parquet").option(
            "path", f"{self.root}/{name}"
        )
        return self._start(name, writer.partitionBy(*partition_columns))

    def _read_files(self, name: str, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.root}/{name}")
            .select(*schema.names)
        )

    def _for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame], object],
        mode: str = "append",
    ) -> Self:
        def on_batch(batch: DataFrame, _batch_id: int) -> None:
            handler(batch)

        return self._start(
            "batches", stream.writeStream.outputMode(mode).foreachBatch(on_batch)
        )
