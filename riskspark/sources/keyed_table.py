"""A merge-on-read Parquet table that supports upserts without a full scan or rewrite."""

import json
import uuid
from collections.abc import Collection, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskspark.sources import files

BUCKETS_SETTING = "spark.riskspark.table.buckets"
DEFAULT_BUCKETS = 8

# Maps each bucket to the directories that hold its current rows.
_BucketDirs = dict[int, list[str]]


class KeyedTable:
    """A table with one row per key, updated through named commits from a single writer.

    Keys are hashed into buckets. The first commit fixes the bucket count: `buckets` if given,
    otherwise the session's `BUCKETS_SETTING`. A commit writes only the changed rows, to a new
    directory per bucket, and becomes visible once its marker file, which lists the live
    directories, exists. An interrupted write therefore leaves the last committed snapshot intact.
    Reads return the most recently committed row for each key.

    A bucket with more than `compact_every` directories is compacted into one; other buckets are
    not rewritten. Cleaning up superseded directories is left to the table owner.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 16,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.compact_every = compact_every
        self.columns = StructType.fromDDL(schema).names
        self.buckets = buckets or int(
            spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        )
        self._live: _BucketDirs = {}
        self._n_commits = 0
        if markers := self._markers():
            manifest = json.loads(
                files.read_text(spark, files.join(path, "commits", markers[-1]))
            )
            self.buckets = manifest["buckets"]
            self._live = dict(manifest["live"])
            self._n_commits = int(markers[-1].partition("-")[0]) + 1

    def commit_names(self) -> list[str]:
        """Return the names of completed commits, oldest first."""
        return [unquote(marker.partition("-")[2]) for marker in self._markers()]

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows. If `only` is given, filter to its keys and prune other buckets."""
        if only is None:
            return self._current(self._live.values())
        keys_df = only.select(self.keys)
        bucket_rows = self._with_bucket(keys_df).select("bucket").distinct().collect()
        return self._current(
            [self._live.get(bucket, []) for (bucket,) in bucket_rows], keys_df
        )

    def upsert(self, df: DataFrame, commit_name: str) -> None:
        """Insert or replace the rows in `df`, which must not contain duplicate keys."""
        new_dirs = self._write(df)
        live_dirs = self._live | {
            b: self._live.get(b, []) + dirs for b, dirs in new_dirs.items()
        }
        if to_compact := [
            dirs for dirs in live_dirs.values() if len(dirs) > self.compact_every
        ]:
            live_dirs |= self._write(self._current(to_compact))
        self._commit(live_dirs, commit_name)

    def replace(self, df: DataFrame, commit_name: str) -> None:
        """Overwrite the entire table with `df`."""
        self._commit(self._write(df), commit_name)

    def _write(self, df: DataFrame) -> _BucketDirs:
        attempt_dir = f"commit={self._n_commits}/attempt=a{uuid.uuid4().hex[:8]}"
        target_path = files.join(self.path, "data", attempt_dir)
        bucketed_df = self._with_bucket(df.select(self.columns)).repartition("bucket")
        bucketed_df.write.partitionBy("bucket").parquet(target_path)
        partitions = files.list_dir(self.spark, target_path)
        return {
            int(name.partition("=")[2]): [files.join(attempt_dir, name)]
            for name in partitions
        }

    def _commit(self, live_dirs: _BucketDirs, name: str) -> None:
        marker = files.join(
            self.path, "commits", f"{self._n_commits:010d}-{quote(name, safe='')}"
        )
        temp_marker = files.join(self.path, "commits", f"_{uuid.uuid4().hex}")
        manifest = {"buckets": self.buckets, "live": list(live_dirs.items())}
        files.write_text(self.spark, temp_marker, json.dumps(manifest))
        files.move(self.spark, temp_marker, marker)
        self._live, self._n_commits = live_dirs, self._n_commits + 1

    def _current(
        self, bucket_dirs: Collection[list[str]], keys_df: DataFrame | None = None
    ) -> DataFrame:
        data_dir = files.join(self.path, "data")
        paths = [
            files.join(data_dir, subdir) for dirs in bucket_dirs for subdir in dirs
        ]
        reader = self.spark.read.schema(self.schema)
        versions_df = (
            reader.option("basePath", data_dir) if paths else reader
        ).parquet(*paths)
        if keys_df is not None:
            versions_df = versions_df.join(keys_df, self.keys, "left_semi")
        if any(len(dirs) > 1 for dirs in bucket_dirs):
            row_num = F.row_number().over(
                Window.partitionBy(*self.keys).orderBy(F.desc("commit"))
            )
            versions_df = versions_df.withColumn("_age", row_num).filter("_age = 1")
        return versions_df.select(self.columns)

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "bucket", F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets))
        )

    def _markers(self) -> list[str]:
        return files.list_dir(self.spark, files.join(self.path, "commits"))
