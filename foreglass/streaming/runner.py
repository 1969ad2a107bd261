"""Write a stream to a store with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from foreglass.sources.store import Store, Version

# There is no watermark, so state is never evicted. RocksDB keeps it on disk instead of on the JVM heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def process_available_batches(
    stream: DataFrame,
    store: Store,
    write_batch: Callable[[DataFrame, Version], object],
    mode: str = "append",
) -> None:
    """Process all available input, committing each micro-batch as one version, then stop.

    On restart, Spark may replay the last batch. The batch is skipped if its version was already committed.
    Otherwise, the partially written directory stays invisible to readers and the batch is rewritten.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if store.latest(label):
            # Stateful operators commit their state only if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        with store.new_version(label) as version:
            write_batch(batch, version)

    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(commit_batch)
        .option("checkpointLocation", f"{store.root}/_checkpoint")
        .trigger(availableNow=True)
    )
    # A query copies the session config when it starts. Values set by the caller take precedence.
    conf = stream.sparkSession.conf
    unset_keys = [key for key in _STATE_DEFAULTS if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, _STATE_DEFAULTS[key])
    try:
        query = writer.start()
    finally:
        for key in unset_keys:
            conf.unset(key)
    try:
        query.awaitTermination()
    finally:
        query.stop()
