"""Relational sources read over JDBC, with connection settings passed in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Full scan of a relational table.

    Without a partition column the read is one task; large fact tables should
    pass a numeric column with its bounds so that ``num_partitions`` tasks
    each read one range of it in parallel.
    """
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions,
                           properties=properties)


def read_keyed_table(spark: SparkSession, source_format: str, options: dict[str, str]) -> DataFrame:
    """Full scan of a table in a keyed store through its Spark connector.

    ``source_format`` and ``options`` name the connector and its settings
    (hosts, keyspace, table, credentials), all passed in by the caller.
    """
    return spark.read.format(source_format).options(**options).load()
