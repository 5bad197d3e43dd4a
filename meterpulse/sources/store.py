"""Keyed Parquet tables: create, append, upsert and partition replace.

Parquet has no ``MERGE`` or ``DELETE``, so a keyed write rebuilds only the
partitions it touches: the stored rows of those partitions, minus the rows
being replaced, plus the new rows. The merged partitions are staged first and
then swapped in with a dynamic partition overwrite, because Spark cannot
overwrite a path it is reading in the same job. Untouched partitions are never
read or rewritten, so a write costs the size of what it changes, not the size
of the table. One writer per table is assumed. If a writer stops in the middle
of a swap, the next one finishes it from the staged rows before it writes.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that this process created in the same run."""
    hpath, fs = _hadoop_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def match(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Semi or anti join on ``keys`` in which NULL equals NULL."""
    right = right.select(*(F.col(k).alias(f"_right_{k}") for k in keys))
    same = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys))
    return left.join(right, same, how)


class ParquetTable:
    """A Parquet table at ``path`` with a declared schema and partition columns.

    Reads use the declared schema, so a column added to the schema later reads
    as NULL in files written before it existed.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str,
                 partition_by: tuple[str, ...] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = tuple(partition_by)
        self._recovered = False

    # -- lifecycle -----------------------------------------------------------
    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def create_if_absent(self) -> "ParquetTable":
        """Create the table folder; reads with the declared schema then see no rows."""
        hpath, fs = _hadoop_path(self.spark, self.path)
        if not fs.exists(hpath):
            fs.mkdirs(hpath)
        return self

    def recover(self) -> "ParquetTable":
        """Finish the swaps that a stopped writer had staged completely; for writers only."""
        hpath, fs = _hadoop_path(self.spark, self.path)
        if self._recovered or not fs.exists(hpath):
            return self
        self._recovered = True
        staged = [s for s in fs.listStatus(hpath.getParent())
                  if s.getPath().getName().startswith(f"{hpath.getName()}.staging-")]
        for status in sorted(staged, key=lambda s: s.getModificationTime()):
            staging = status.getPath().toString()
            if path_exists(self.spark, f"{staging}/_SUCCESS") and not path_exists(self.spark, f"{staging}/_SWAPPED"):
                self._swap(staging, dynamic=".staging-parts-" in staging)
                marker, files = _hadoop_path(self.spark, f"{staging}/_SWAPPED")
                files.create(marker).close()
        return self

    def has_data(self) -> bool:
        """Whether any data file is stored; stops at the first one found."""
        hpath, fs = _hadoop_path(self.spark, self.path)
        if not fs.exists(hpath):
            return False
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            name = files.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return True
        return False

    def add_columns(self, fields: list[T.StructField]) -> "ParquetTable":
        """Add columns to the declared schema; existing files read them as NULL."""
        names = {f.name for f in self.schema.fields}
        self.schema = T.StructType(self.schema.fields + [f for f in fields if f.name not in names])
        return self

    def read(self) -> DataFrame:
        self.create_if_absent()
        return self.spark.read.schema(self.schema).parquet(self.path)

    # -- writes --------------------------------------------------------------
    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])

    def _writer(self, df: DataFrame, mode: str):
        w = df.write.mode(mode)
        if self.partition_by:
            w = w.partitionBy(*self.partition_by)
        return w

    def append(self, df: DataFrame) -> None:
        self.create_if_absent().recover()
        self._writer(self._conform(df), "append").parquet(self.path)

    def overwrite(self, df: DataFrame) -> None:
        """Replace the whole table with ``df`` (staged, so ``df`` may read the table)."""
        self._swap_in(self._conform(df), dynamic=False)

    def replace_partitions(self, df: DataFrame) -> None:
        """Replace exactly the partitions present in ``df``; others stay."""
        self.create_if_absent().recover()
        self._swap_in(self._conform(df), dynamic=bool(self.partition_by))

    def upsert(self, new: DataFrame, keys: list[str]) -> None:
        """Insert ``new`` rows, replacing stored rows with the same key.

        ``new`` must hold one row per key; NULL keys are equal. Only partitions
        that receive new rows are read and rewritten.
        """
        new = self._conform(new).persist()
        stored = self.recover().read()
        if self.partition_by:
            touched = new.select(*self.partition_by).distinct()
            stored = stored.join(touched, list(self.partition_by), "left_semi")
        kept = match(stored, new, keys, "left_anti")
        self._swap_in(kept.unionByName(new), dynamic=bool(self.partition_by))
        new.unpersist()

    def insert_new(self, new: DataFrame, keys: list[str]) -> None:
        """Append only rows whose key is not stored yet (idempotent append)."""
        new = self._conform(new)
        if not self.recover().has_data():
            self._writer(new, "append").parquet(self.path)
            return
        stored = self.read()
        if self.partition_by:
            touched = new.select(*self.partition_by).distinct()
            stored = stored.join(touched, list(self.partition_by), "left_semi")
        fresh = match(new, stored, keys, "left_anti")
        self._writer(fresh, "append").parquet(self.path)

    def merge_latest(self, new: DataFrame, keys: list[str], order: list[str]) -> None:
        """Upsert where a row replaces the stored one only if it is later by ``order``.

        The result does not depend on the order in which rows arrive, so
        replaying a batch, or the same rows split into other batches, gives
        the same table.
        """
        new = self._conform(new)
        rest = [c for c in new.columns if c not in keys]
        best = F.max_by(F.struct(*rest), F.struct(*order)).alias("_r")
        if not self.recover().has_data():
            latest = new.groupBy(*keys).agg(best).select(*keys, "_r.*")
            self._writer(self._conform(latest), "append").parquet(self.path)
            return
        stored = self.read()
        if self.partition_by:
            touched = new.select(*self.partition_by).distinct()
            stored = stored.join(touched, list(self.partition_by), "left_semi")
        merged = (stored.unionByName(new).groupBy(*keys).agg(best)
                  .select(*keys, "_r.*"))
        self._swap_in(self._conform(merged), dynamic=bool(self.partition_by))

    def _swap_in(self, df: DataFrame, dynamic: bool) -> None:
        if not self.has_data():
            # Nothing stored to replace, and appending may read the table it writes.
            self._writer(df, "append").parquet(self.path)
            return
        staging = f"{self.path}.staging-{'parts' if dynamic else 'all'}-{uuid.uuid4().hex[:12]}"
        self._writer(df, "overwrite").parquet(staging)
        self._swap(staging, dynamic)
        remove_own_folder(self.spark, staging)

    def _swap(self, staging: str, dynamic: bool) -> None:
        staged = self.spark.read.schema(self.schema).parquet(staging)
        w = self._writer(staged, "overwrite")
        if dynamic:
            w = w.option("partitionOverwriteMode", "dynamic")
        w.parquet(self.path)
