"""Named tables for stored stages and published results.

Tables live in one catalog database whose files sit under a root folder, by default the
cluster's shared folder (``spark.checkpoint.dir``). Every write either replaces a table in
full or replaces whole partitions, so rerunning a job after a stop leaves the same tables as
one clean run.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.session import shared_dir
from cadence.sources.tables import EVENT_SCHEMA


class TableStore:
    def __init__(self, spark: SparkSession, database: str = "cadence", root: str | None = None):
        self.spark = spark
        self.database = database
        self.root = (root or f"{shared_dir(spark)}/tables").rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/{database}.db'")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def path(self, table: str) -> str:
        return f"{self.root}/{self.database}.db/{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def replace(
        self,
        df: DataFrame,
        table: str,
        partition_by: list[str] | None = None,
        format: str = "parquet",
        options: dict[str, str] | None = None,
    ) -> DataFrame:
        """Writes df as the table's full content, whatever it held before; returns it read back.

        Rows of one partition are brought together first, so that each gets few files. `options` are those of
        the format; the table keeps them for its readers.
        """
        df = df.hint("rebalance", *partition_by) if partition_by else df
        writer = df.write.mode("overwrite").format(format).options(**(options or {})).option("path", self.path(table))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.name(table))
        return self.read(table)

    def ensure_partitioned(self, table: str, schema_ddl: str, partition_column: str) -> None:
        """Creates an empty partitioned table if missing and registers partitions on disk."""
        if not self.exists(table):
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({schema_ddl}) USING parquet "
                f"PARTITIONED BY ({partition_column}) LOCATION '{self.path(table)}'"
            )
            if self._path_exists(self.path(table)):
                self.spark.sql(f"MSCK REPAIR TABLE {self.name(table)}")

    def _path_exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def bound(self, spark: SparkSession) -> "TableStore":
        """The same store used from another session, such as a streaming batch's session."""
        other = object.__new__(TableStore)
        other.spark, other.database, other.root = spark, self.database, self.root
        return other

    @staticmethod
    @contextmanager
    def _overwriting(spark: SparkSession, mode: str):
        key = "spark.sql.sources.partitionOverwriteMode"
        old = spark.conf.get(key, None)
        spark.conf.set(key, mode)
        try:
            yield
        finally:
            if old is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, old)

    def overwrite_partitions(self, df: DataFrame, table: str) -> None:
        """Replaces exactly the partitions present in df; other partitions stay as they were.

        The mode is set on the session that runs the write, which for a streaming batch is
        the stream's own session. Rows of one partition (the last column) are brought together
        first, so that each gets few files.
        """
        with self._overwriting(df.sparkSession, "dynamic"):
            df.hint("rebalance", df.columns[-1]).write.insertInto(self.name(table), overwrite=True)

    def replace_keyed(self, df: DataFrame, table: str, key: str, buckets: int = 64) -> DataFrame:
        """Writes df as the full content of a table whose rows can be replaced by key with `upsert`.

        Rows lie in partitions by a hash of the key; the column `bucket` is added for it.
        """
        return self.replace(df.withColumn("bucket", self._bucket(key, buckets)), table, partition_by=["bucket"])

    @staticmethod
    def _bucket(key: str, buckets: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")

    def upsert(self, rows: DataFrame, table: str, key: str, buckets: int = 64) -> None:
        """Replaces the rows of a keyed table that have the same key, and adds the others.

        `rows` has each key once. Only the partitions that hold one of the keys are rewritten, and doing it
        again changes nothing. `buckets` is as given when the table was written.
        """
        rows = self.staged(rows.withColumn("bucket", self._bucket(key, buckets)))
        stored = self.read(table)
        touched = stored.join(F.broadcast(rows.select("bucket").distinct()), "bucket", "left_semi")
        kept = touched.join(rows.select(key), key, "left_anti").select(*stored.columns)
        self.overwrite_partitions(self.staged(kept.unionByName(rows)), table)

    def drop_partition(self, table: str, column: str, value: str) -> None:
        """Removes one partition with its rows.

        The partition is emptied first: dropping it alone would leave its files, which a later
        registration of the table would bring back.
        """
        self._empty(table, f"PARTITION ({column} = {value})", {column})
        self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS PARTITION ({column} = {value})")

    def _empty(self, table: str, partition: str, given: set[str]) -> None:
        fields = [f for f in self.read(table).schema if f.name not in given]
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in fields)
        with self._overwriting(self.spark, "static"):
            self.spark.sql(f"INSERT OVERWRITE TABLE {self.name(table)} {partition} SELECT {nothing} WHERE false")

    def append(self, df: DataFrame, table: str) -> None:
        df.write.insertInto(self.name(table), overwrite=False)

    def create_event_table(self, table: str = "events") -> DataFrame:
        """Creates or replaces the empty typed event table."""
        return self.replace(self.spark.createDataFrame([], EVENT_SCHEMA), table)

    def drop_tables(self, tables: list[str], if_exists: bool = False) -> None:
        """Drops stored tables with their rows; a missing table is an error unless if_exists is set."""
        clause = "IF EXISTS " if if_exists else ""
        for table in tables:
            if self.exists(table):
                self._empty(table, "", set())
            self.spark.sql(f"DROP TABLE {clause}{self.name(table)}")

    def staged(self, df: DataFrame) -> DataFrame:
        """Materialises df in the shared checkpoint folder, cutting its lineage.

        Used before a table is rewritten from data that was read from the same table.
        """
        shared_dir(self.spark)
        return df.checkpoint(eager=True)
