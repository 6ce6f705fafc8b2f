"""Database tables over JDBC: whole-table reads split by a numeric column and
batched appends.

Both need the database's JDBC driver on the Spark class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, num_partitions: int = 64,
              fetch_size: int = 10_000) -> DataFrame:
    """Load a whole database table.

    With ``partition_column`` (a numeric, date or timestamp column) the table
    is read by ``num_partitions`` parallel range queries whose bounds come
    from one ``min``/``max`` query, so a large table is not pulled through a
    single connection.  Without it the table is read by one task, which only
    suits small dimensions.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
        properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=bounds["lo"],
                           upperBound=bounds["hi"], numPartitions=num_partitions, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               batch_size: int = 1_000, max_connections: int | None = None) -> None:
    """Append ``df`` to a database table in batched inserts.

    Each task opens one connection; ``max_connections`` caps how many tasks
    write at once (the frame is coalesced to that many partitions, without a
    shuffle) so a large job does not exhaust the database's connections.
    """
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    out = df
    if max_connections is not None:
        props["numPartitions"] = str(max_connections)
        out = df.coalesce(max_connections)
    out.write.mode("append").jdbc(url, table, properties=props)
