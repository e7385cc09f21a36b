"""State store settings for streaming aggregations, applied when a stream first starts."""

# There are few classes and nights, and each task pre-aggregates them before the shuffle. The
# session's default partition count would only add state files for each batch to commit.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}

# State that grows with the archive is kept on disk in RocksDB, with changelog checkpointing.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
