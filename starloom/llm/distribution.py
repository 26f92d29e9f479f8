"""Staging, partition sizing and skew handling shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from starloom.functions.expressions import literal
from starloom.llm.batches import MIB
from starloom.session import temporary_folder

# Salts are allocated to each join key in proportion to its share of the rows.
MAX_SALTS = 2048
BROADCAST_BYTES = 128 * MIB
TASK_BYTES = 32 * MIB
# Spark's default limit on the number of buckets in a bucketed table.
MAX_TASKS = 100_000
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Buckets(NamedTuple):
    """The number of hash buckets in a shuffle and the number of tasks that process them."""

    count: int
    tasks: int

    @classmethod
    def for_texts(cls, docs: DataFrame, bucket_bytes: int) -> Buckets:
        """Measure the ``text`` column and choose counts that bound bytes per bucket and task."""
        total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        n_tasks = min(max(parallelism, total_bytes // TASK_BYTES + 1), MAX_TASKS)
        return cls(
            max(total_bytes // bucket_bytes + 1, TASK_BYTES // bucket_bytes * n_tasks),
            n_tasks,
        )

    def group(self, rows: DataFrame) -> GroupedData:
        """Repartition and group rows by ``bucket``, distributing buckets evenly across tasks."""
        typed_df = rows.withColumn("bucket", F.col("bucket").cast("int"))
        return typed_df.repartitionById(self.tasks, F.col("bucket")).groupBy("bucket")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of shuffle files as soon as each write completes."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)


def stage_bucketed(rows: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Stage rows as a bucketed table so that joins and groupings on ``key`` do not shuffle them."""
    spark = rows.sparkSession
    table_name = f"starloom_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(n_buckets, key)
    with temporary_folder(spark, "buckets") as path:
        writer.saveAsTable(table_name, "parquet", path=path, compression="zstd")
    # The plan retains the bucket spec and the files remain, so the catalog entry can be dropped.
    staged_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return staged_df


def broadcast_if_small(table: DataFrame, row_bytes_sql: str) -> DataFrame:
    """Mark a staged table for broadcast if ``row_bytes_sql`` sums to at most ``BROADCAST_BYTES``.

    The limit exceeds Spark's default auto-broadcast threshold because the alternative here is to
    shuffle all the text. No hint is added if the session has disabled broadcast joins.
    """
    if table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return table
    size_bytes = table.selectExpr(f"sum({row_bytes_sql})").first()[0] or 0
    return F.broadcast(table) if size_bytes <= BROADCAST_BYTES else table


def salted_join(
    rows: DataFrame, key: Column, salt_by: Column, table: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a staged table on its unique ``key`` column, salting skewed keys.

    The table's ``key_rows`` column holds the row count for each key. Rows with null keys, which
    never match, and hot keys are salted by a hash of ``salt_by``. There are fewer than
    ``MAX_SALTS`` hot keys. Spark broadcasts the table instead if its measured size is small.
    """
    row_fraction = F.col("key_rows") / table.agg(F.sum("key_rows")).scalar()
    salt_counts_df = table.select(
        F.xxhash64("key"), F.ceil(row_fraction * MAX_SALTS).alias("salts")
    )
    salt_counts = F.expr(
        literal(dict(salt_counts_df.where("salts > 1").collect()))
    ).cast("map<bigint, int>")

    def get_salt_count(column: Column) -> Column:
        return F.coalesce(F.try_element_at(salt_counts, F.xxhash64(column)), F.lit(1))

    salted_df = table.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), get_salt_count(table["key"]) - 1))
    )
    salt = F.pmod(F.hash(salt_by), F.nvl2(key, get_salt_count(key), F.lit(MAX_SALTS)))
    joined_df = rows.join(
        salted_df, (key == salted_df["key"]) & (salt == salted_df["salt"]), how
    )
    return joined_df.drop(salted_df["key"], salted_df["salt"])
