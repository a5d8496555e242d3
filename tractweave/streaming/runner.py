"""Write a stream to a table store with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tractweave.storage.commits import TableStore

BatchWriter = Callable[[TableStore, DataFrame, int], None]

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def format_batch_label(batch_id: int) -> str:
    return f"batch-{batch_id}"


def start_stream(
    df: DataFrame,
    output_dir: str,
    write_batch: BatchWriter,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to ``write_batch``, which must commit it at most once, under its batch label.

    On restart, Spark replays the in-flight batch. Commits are atomic, so the label shows whether that
    batch was already applied. With a ``trigger_interval``, such as ``"5 minutes"``, the query keeps
    running; without one, it processes all available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = TableStore(batch_df.sparkSession, output_dir)
        if store.has_applied(format_batch_label(batch_id)):
            # The batch must still be consumed so that Spark updates its state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(store, batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _use_state_store_defaults(df.sparkSession):
        return writer.start(checkpointLocation=f"{output_dir}/_checkpoint")


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily use the RocksDB state store and one shuffle partition per core, unless already configured.

    The default state store keeps all state on the JVM heap. Adaptive query execution cannot repartition
    state, and Spark's default of 200 partitions suits few clusters.
    """
    defaults = {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
