"""Idempotent streaming sinks: replaying a micro-batch after a restart produces the same table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from seriesmart.session import settings
from seriesmart.sources.files import exists, read_json_marker
from seriesmart.sources.incremental import (
    TOMBSTONE_COLUMN,
    CombineFn,
    KeyedTable,
    append_new_keys,
)
from seriesmart.sources.warehouse import Warehouse

Transform = Callable[[DataFrame], DataFrame]

# Each shuffle partition has a state store that is checkpointed after every batch. Daily and
# hourly aggregates need only a few partitions, regardless of cluster size.
STATE_PARTITIONS = 4


class TableSink:
    """Streaming sink for a warehouse table. Each write method runs a query and returns the table.

    The query resumes from its checkpoint and stops once all available data is processed. If
    ``poll_seconds`` is set, it instead polls for new files at that interval until stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        output_root: str | None = None,
        poll_seconds: int | None = None,
    ):
        self.spark = spark
        self.name = name
        self.warehouse = Warehouse(spark, output_root)
        self.path = self.warehouse.table_path(name)
        self.progress_path = self.warehouse.progress_path(name)
        self.poll_seconds = poll_seconds

    def append(self, stream_df: DataFrame) -> DataFrame:
        """Append a stateless stream through Spark's transactional file sink."""
        writer = stream_df.writeStream.format("parquet").option("path", self.path)
        self._start(writer).awaitTermination()
        return self._stored(like=stream_df)

    def append_once(
        self, stream_df: DataFrame, prepare: Transform, key: str
    ) -> DataFrame:
        """Append each prepared micro-batch, deduplicating on ``key`` across batches."""

        def write_batch(batch_df: DataFrame, _: int) -> None:
            append_new_keys(prepare(batch_df), self.path, key)

        self._start(stream_df.writeStream.foreachBatch(write_batch)).awaitTermination()
        return self._stored(like=prepare(_empty_like(stream_df)))

    def keep_totals(self, aggregated_df: DataFrame) -> DataFrame:
        """Overwrite the table with a small streaming aggregate after each successful batch."""

        def write_batch(batch_df: DataFrame, _: int) -> None:
            self.warehouse.replace(self.name, batch_df)

        with settings(
            self.spark, {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
        ):
            query = self._start(
                aggregated_df.writeStream.outputMode("complete").foreachBatch(
                    write_batch
                )
            )
        query.awaitTermination()
        return self._stored(like=aggregated_df)

    def merge(
        self,
        stream_df: DataFrame,
        prepare: Transform,
        keys: Sequence[str],
        combine: CombineFn,
        initial: Callable[[], DataFrame] | None = None,
        grouped: bool = True,
    ) -> DataFrame:
        """Merge each prepared micro-batch into a keyed table, created empty or from ``initial()``.

        If the checkpoint is lost, batches are rejected because replays can no longer be detected.
        """
        table = KeyedTable(self.spark, self.path, keys, grouped)
        if not table.exists():
            empty_df = prepare(_empty_like(stream_df))
            table.create(
                initial()
                if initial
                else combine(empty_df, empty_df).drop(TOMBSTONE_COLUMN)
            )

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = read_json_marker(self.spark, f"{self.progress_path}/metadata")[
                "id"
            ]
            target_table = KeyedTable(batch_df.sparkSession, self.path, keys, grouped)
            target_table.merge(prepare(batch_df), combine, (stream_id, batch_id))

        self._start(stream_df.writeStream.foreachBatch(merge_batch)).awaitTermination()
        return table.read()

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        writer = writer.option("checkpointLocation", self.progress_path)
        if self.poll_seconds is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=f"{self.poll_seconds} seconds").start()

    def _stored(self, like: DataFrame) -> DataFrame:
        if not exists(self.spark, self.path):
            return _empty_like(like)
        return self.spark.read.schema(like.schema).parquet(self.path)


def _empty_like(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([], df.schema).limit(0)
