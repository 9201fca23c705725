"""Read files as a stream and run checkpointed micro-batch jobs over them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, struct
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from limnoflow.sizes import tune_partitions_for
from limnoflow.sources.files import FileTable
from limnoflow.sources.folders import HadoopFolder, scratch_tables
from limnoflow.sources.footers import enable_nanosecond_reads, cast_columns_to_schema
from limnoflow.sources.ledger import Ledger
from limnoflow.sources.parquet import no_rows
from limnoflow.sources.partitioned import PartitionedTable
from limnoflow.sources.stores import relative_file_columns

Feed = FileTable | DataFrame

MAX_BYTES_PER_BATCH = 64 << 30


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream a Parquet file or a growing directory, processing any backlog in bounded batches.

    Columns are cast to ``schema``. The stored types may differ from it, provided that all files
    share the same types and at least one file already exists.
    """
    stored_schema = FileTable(spark, path, schema).stored_schema()
    enable_nanosecond_reads(spark, stored_schema)
    tune_partitions_for(
        spark.read.schema(stored_schema).parquet(path), at_once=bytes_per_batch
    )
    reader = spark.readStream.format("parquet").schema(stored_schema)
    stream_df = _load_file_stream(reader, HadoopFolder(spark, path), bytes_per_batch)
    return stream_df.select(*cast_columns_to_schema(stored_schema, schema))


def get_feed_session(feed: Feed) -> SparkSession:
    """Return the SparkSession associated with a feed."""
    return feed.spark if isinstance(feed, FileTable) else feed.sparkSession


@dataclass(frozen=True)
class StreamJob:
    """A streaming job defined by its input feeds, a micro-batch handler and a result table.

    ``process`` receives each feed's new rows and the batch ID. Spark replays an interrupted batch
    with the same ID, so it must be idempotent. Tables it materializes are scoped to that batch. The
    ``histories`` it appends to have their small files compacted every ``compact_every`` batches.
    ``bookkeeping`` lists internal columns of the stored table that are dropped from the result.

    A feed is either a streaming DataFrame or a file table. For file tables, only file paths are
    streamed, and each batch reads the matching files using their own partition layout and schema,
    both of which may evolve while the job runs. Files already superseded by then are skipped, since
    their replacements will also be streamed.
    """

    feeds: Sequence[Feed]
    process: Callable[..., None]
    result: PartitionedTable | Ledger
    folder: str
    histories: Sequence[PartitionedTable] = ()
    compact_every: int = 32
    bookkeeping: Sequence[str] = ()

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``; if unset, process the backlog and stop."""

        def run_batch(batch: DataFrame, batch_id: int) -> None:
            for history_table in self.histories:
                history_table.recover()
                if batch_id % self.compact_every == 0:
                    history_table.compact(max_small_files=self.compact_every // 2)
            with scratch_tables(self.result.spark):
                feed_batches = _demultiplex_batch(batch, len(self.feeds))
                self.process(*map(_read_batch_rows, self.feeds, feed_batches), batch_id)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        stream_df = _multiplex_streams([_to_stream(feed) for feed in self.feeds])
        return (
            stream_df.writeStream.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            )
            .foreachBatch(run_batch)
            .trigger(**trigger)
            .start()
        )

    def run(self, interval: str | None = None) -> DataFrame:
        """Call :meth:`start`, wait for the query to terminate and return the stored result."""
        self.start(interval).awaitTermination()
        return self.result.read().drop(*self.bookkeeping)


def _load_file_stream(
    reader: DataStreamReader, folder: HadoopFolder, bytes_per_batch: int
) -> DataFrame:
    # Spark streams only directories and globs, so turn a single file into a glob that matches it.
    path = f"{folder.path[:-1]}[{folder.path[-1]}]" if folder.is_file() else folder.path
    # Moved files keep their original modification time and must not be skipped as too old.
    return reader.load(path, maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d")


def _to_stream(feed: Feed) -> DataFrame:
    if not isinstance(feed, FileTable):
        return feed
    reader = feed.spark.readStream.format("binaryFile").option(
        "recursiveFileLookup", True
    )
    reader.schema(
        "path string, modificationTime timestamp, length long, content binary"
    )
    return _load_file_stream(reader, feed.folder, MAX_BYTES_PER_BATCH).select(
        relative_file_columns(feed.folder)
    )


def _read_batch_rows(feed: Feed, batch: DataFrame) -> DataFrame:
    if not isinstance(feed, FileTable):
        return batch
    if feed.folder.is_file():
        return no_rows(feed.spark, feed.schema) if batch.isEmpty() else feed.read()
    return feed.listing(feed.files().join(batch, "path", "left_semi")).read()


def _multiplex_streams(streams: Sequence[DataFrame]) -> DataFrame:
    """Union the streams, giving each a struct column that is null in the other streams' rows."""
    if len(streams) == 1:
        return streams[0]
    packed_dfs = (
        df.select(struct("*").alias(f"feed_{i}")) for i, df in enumerate(streams)
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), packed_dfs)


def _demultiplex_batch(batch: DataFrame, n_feeds: int) -> list[DataFrame]:
    if n_feeds == 1:
        return [batch]
    return [batch.where(isnotnull(name)).select(f"{name}.*") for name in batch.columns]
