"""What replicas hold, stored in buckets of keys and rolled forward in place.

A replica's rows lie in buckets by the hash of their key. Restoring a log writes only the
buckets that the log's changes touch; an index names the version of every bucket. What one
write brings, a version, shares its files, since there may be more buckets than any storage
lists quickly. A read opens only the versions that its buckets are in.
Deleted keys stay as rows that are not live, so that applying changes again, or older ones
that arrive late, gives the same contents as applying them in order.

Data is written before the index names it, so a write that stops half way changes nothing,
and repeating it replaces its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.operators.states import REPLICA
from ferry.plans.store import TableStore

ROWS_PER_BUCKET = 2_000_000
BUCKET = [*REPLICA, "bucket"]
# A row image with the change it comes from; the greatest of a key's images is the one it has.
IMAGE = ["lsn", "ingested_at", "live", "value", "props"]
ROWS = ("row_key bigint, lsn bigint, ingested_at timestamp_ntz, live boolean, value double, props string, "
        "version int, database_name string, server_instance string, bucket int")


def as_images(changes: DataFrame) -> DataFrame:
    """Clean changes as row images: deletes are not live."""
    return changes.withColumn("live", F.col("op") == "U").drop("op", "commit_time")


def newest(images: DataFrame, by: list[str]) -> DataFrame:
    """Each key's latest image, combined before the shuffle, so that a hot key is no burden."""
    latest = images.groupBy(*by, "row_key").agg(F.max(F.struct(*IMAGE)).alias("i"))
    return latest.select(*by, "row_key", "i.*")


class ReplicaStore:
    """The contents of the replicas in a workspace."""

    def __init__(self, store: TableStore, rows_per_bucket: int = ROWS_PER_BUCKET):
        self.store, self.rows_per_bucket = store, rows_per_bucket
        self.folder = f"{store.root}/replicas"

    def exists(self) -> bool:
        return self.store.exists("replica_buckets")

    def index(self) -> DataFrame:
        """One row per replica and bucket: its version, the replica's number of buckets and log position."""
        if self.exists():
            return self.store.read("replica_buckets")
        return self.store.spark.createDataFrame(
            [], "database_name string, server_instance string, bucket int, buckets int, version int, position bigint")

    def positions(self) -> DataFrame:
        return self.index().select(*REPLICA, "position").distinct()

    def _images(self, buckets: DataFrame) -> DataFrame:
        """Stored images of the given buckets (``BUCKET`` and ``version``); files of a stopped write are not read."""
        buckets = buckets.where("version > 0").select(*BUCKET, "version")
        versions = [r.version for r in buckets.select("version").distinct().collect()]
        if not versions:
            return self.store.spark.createDataFrame([], ROWS).drop("version")
        stored = self.store.spark.read.schema(ROWS).option("basePath", self.folder).parquet(*[self._path(v) for v in versions])
        return stored.join(F.broadcast(buckets), [*BUCKET, "version"]).drop("version")

    def _path(self, version: int) -> str:
        return f"{self.folder}/version={version}"

    def rows(self) -> DataFrame:
        """The rows every replica holds now."""
        return self._images(self.index()).where("live").drop("live", "bucket")

    def lookup(self, keys: DataFrame) -> DataFrame:
        """The rows that replicas hold of the given keys (``REPLICA`` and ``row_key``), from these keys' buckets alone."""
        index = self.index()
        keys = keys.join(index.select(*REPLICA, "buckets").distinct(), REPLICA).withColumn("bucket", _bucket()).drop("buckets")
        held = self._images(index.join(keys.select(*BUCKET).distinct(), BUCKET, "left_semi"))
        return held.join(keys, [*BUCKET, "row_key"], "left_semi").where("live").drop("live", "bucket")

    def _write(self, images: DataFrame, buckets: DataFrame) -> None:
        """Store images as the new contents of their buckets, and then the index with these buckets in place of old ones."""
        version = self.store.latest_version("replica_buckets") + 1
        images.write.mode("overwrite").parquet(self._path(version))
        new = buckets.withColumn("version", F.coalesce("version", F.lit(version)))
        kept = self.index().join(new, REPLICA, "left_anti")
        self.store.write("replica_buckets", kept.unionByName(new))

    def seed(self, base: DataFrame, positions: DataFrame, changes: DataFrame | None = None) -> None:
        """Replace all a replica holds, for the replicas in ``positions`` (``REPLICA`` and ``position``).

        ``base`` has snapshot rows per dataset (``lsn`` is the snapshot's position), and
        ``changes`` clean changes above it, of which each replica gets those up to its own position
        (none where that is null). Replicas are few and go to every task, so that no task gets
        all changes of a dataset.
        """
        sizes = base.groupBy("database_name").agg(F.ceil(F.count("*") / self.rows_per_bucket).cast("int").alias("buckets"))
        reps = positions.join(sizes, "database_name", "left").withColumn("buckets", F.coalesce("buckets", F.lit(1)))
        start = base.withColumn("live", F.lit(True)).withColumn("ingested_at", F.lit(None).cast("timestamp_ntz"))
        start = start.join(F.broadcast(reps.select(*REPLICA, "buckets")), "database_name")
        if changes is not None:
            start = start.unionByName(as_images(changes).join(F.broadcast(reps), "database_name").where("lsn <= position").drop("position"))
        images = newest(start.withColumn("bucket", _bucket()), BUCKET)
        every = reps.select(*REPLICA, F.explode(F.sequence(F.lit(0), F.col("buckets") - 1)).alias("bucket"), "buckets",
                            F.lit(None).cast("int").alias("version"), "position")
        self._write(images, every)

    def apply(self, changes: DataFrame, positions: DataFrame) -> None:
        """Roll the replicas in ``positions`` forward by ``changes``, and note their new positions.

        ``changes`` has clean changes with the ``server_instance`` they are for. Only buckets
        with a changed key are written.
        """
        index = self.index().drop("position").join(positions, REPLICA)
        self.store.write("replica_changes", as_images(changes).join(F.broadcast(index.select(*REPLICA, "buckets").distinct()), REPLICA)
                         .withColumn("bucket", _bucket()).drop("buckets"))
        new = self.store.read("replica_changes").select("row_key", *IMAGE, *BUCKET)
        touched = new.select(*BUCKET).distinct().withColumn("_touched", F.lit(True))
        index = index.join(touched, BUCKET, "left")
        old = self._images(index.where("_touched"))
        images = newest(old.unionByName(new), BUCKET)
        self._write(images, index.withColumn("version", F.when(F.col("_touched").isNull(), F.col("version"))).drop("_touched"))


def _bucket():
    return F.pmod(F.xxhash64("row_key"), F.col("buckets")).cast("int")
