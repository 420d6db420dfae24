"""Write streams to a ``TableStore`` with exactly-once semantics."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from acctrisk.errors import InputError
from acctrisk.session import defaults_applied
from acctrisk.sources import filesystem
from acctrisk.sources.inputs import read_parquet
from acctrisk.sources.store import TableStore
from acctrisk.workspace import new_scratch_path, scratch_scope

# There is no watermark, so state is never evicted. Keep it on disk in RocksDB unless the session overrides this.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream rows from a single Parquet file, or from all current and future Parquet files in a directory."""
    schema = read_parquet(spark, path).schema
    fs, hadoop_path = filesystem.resolve(spark, path)
    if fs.isFile(hadoop_path):
        # The file source requires a directory or glob, so use a glob that matches only this file.
        path = f"{hadoop_path.getParent().toString()}/{{{hadoop_path.getName()}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its micro-batch handler, and the name of its output ``table``."""

    stream: DataFrame
    apply: Callable[[TableStore, DataFrame], object]
    table: str
    output_mode: str = "append"
    sorted_by: Mapping[str, str] | None = None

    def start(
        self, store_path: str, every_seconds: float | None = None
    ) -> StreamingQuery:
        """Start or resume the job in ``store_path``. Without a trigger interval, process available input and stop."""
        spark = self.stream.sparkSession
        checkpoint_path = f"{store_path}/_checkpoint"
        # Without the checkpoint, Spark would restart batch ids at 0 and new batches would be skipped as replays.
        if TableStore(spark, store_path).progress and not filesystem.exists(
            spark, checkpoint_path
        ):
            raise InputError(
                f"{store_path} holds tables but no stream checkpoint; use a new folder"
            )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(spark):
                # Write replayed batches too, because Spark's state store only advances when a batch is consumed.
                batch_path = new_scratch_path(spark, "batch")
                batch.write.parquet(batch_path)
                store = TableStore(spark, store_path, self.sorted_by)
                if batch_id > store.progress.get("batch_id", -1):
                    self.apply(
                        store, spark.read.schema(batch.schema).parquet(batch_path)
                    )
                    store.commit(batch_id=batch_id)

        trigger = (
            {"availableNow": True}
            if every_seconds is None
            else {"processingTime": f"{every_seconds} seconds"}
        )
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with defaults_applied(spark, _ROCKSDB_STATE_STORE_CONF):
            return writer.start(checkpointLocation=checkpoint_path)

    def catch_up(self, store_path: str) -> DataFrame:
        """Process all pending input for the job in ``store_path`` and return its output table."""
        self.start(store_path).awaitTermination()
        return TableStore(self.stream.sparkSession, store_path).read(self.table)
