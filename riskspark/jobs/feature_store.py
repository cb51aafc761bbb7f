"""Customer feature store with incremental updates and historical snapshot backfills."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskspark.operators import features
from riskspark.operators.features import DEFAULT_SNAPSHOT, FEATURES, TOTALS_SCHEMA
from riskspark.operators.frames import checkpoint_to_shared_dir
from riskspark.sources.keyed_table import KeyedTable
from riskspark.sources.outputs import overwrite_partitions


class FeatureStore:
    """Incrementally maintained customer features across all applied loads.

    Stores per-customer totals, from which features can be derived for any snapshot. Each load is
    merged into its customers' totals without rereading earlier loads. Only the `buckets` that
    contain those customers are read.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        schema = f"customer_id string, {TOTALS_SCHEMA}, last_loaded_at timestamp_ntz"
        self._table = KeyedTable(spark, path, schema, ["customer_id"], buckets=buckets)

    def applied_loads(self) -> list[str]:
        return self._table.commit_names()

    def apply(self, load_id: str, transactions: DataFrame) -> bool:
        """Merge a load atomically; return False if `load_id` was already applied."""
        applied_ids = self.applied_loads()
        if load_id in applied_ids:
            return False
        updates = features.aggregate_customer_totals(
            transactions, F.max("loaded_at").alias("last_loaded_at")
        )
        if applied_ids:
            updates = self._added_to_stored(checkpoint_to_shared_dir(updates))
        self._table.upsert(updates, load_id)
        return True

    def read(self, snapshot: date = DEFAULT_SNAPSHOT) -> DataFrame:
        """Return (customer_id, FEATURES, last_loaded_at) for each customer."""
        customers = features.with_features(self._table.read(), snapshot)
        return customers.select("customer_id", *FEATURES, "last_loaded_at")

    def _added_to_stored(self, incoming: DataFrame) -> DataFrame:
        existing = self._table.read(only=incoming).selectExpr("*", "false AS is_new")
        partial_totals = existing.unionByName(
            incoming.selectExpr("*", "true AS is_new")
        )
        last_loaded_at = F.max("last_loaded_at").over(Window.partitionBy("customer_id"))
        merged = features.accumulate_totals(partial_totals, "is_new")
        return merged.withColumn("last_loaded_at", last_loaded_at).filter("is_new")


def backfill_rfm(
    transactions: DataFrame, snapshots: Sequence[date], output_dir: str
) -> DataFrame:
    """Write RFM features as of each snapshot to `rfm_history` and return the full table.

    The table is partitioned by snapshot date; only the given snapshots' partitions are overwritten.
    """
    totals = features.compute_snapshot_totals(transactions, snapshots)
    history = features.with_features(
        totals, F.col("snapshot_date").cast("timestamp_ntz")
    )
    columns = ["snapshot_date", "customer_id", "recency", "frequency", "monetary"]
    saved_df = overwrite_partitions(
        history.select(columns), output_dir, "rfm_history", "snapshot_date"
    )
    return saved_df.select(columns)
