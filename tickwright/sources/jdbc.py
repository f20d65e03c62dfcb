"""Reading query results from a relational database in parallel key ranges.

The database evaluates the SQL (filters included); Spark splits the result on an integral key into
``num_partitions`` ranges and fetches each range over its own connection, ``fetch_size`` rows per
round trip.  The database also says where the ranges begin, so that each has as many rows as the others
however unevenly the keys lie.  The first range takes null keys too and the outer ranges are open, so no row is lost or repeated.
Credentials come from the caller in ``properties`` and are passed to the driver only.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tickwright.functions.columns import lowercase_labels

FETCH_SIZE = 2000


@dataclass(frozen=True)
class JdbcSource:
    """A database reached through JDBC; ``properties`` carries ``user``, ``password`` and ``driver``."""

    url: str
    properties: dict = field(default_factory=dict, repr=False)


@dataclass(frozen=True)
class CatalogSource:
    """Tables already registered in the Spark session, queried with Spark SQL (for tables Spark holds)."""


def range_starts_sql(sql: str, key: str, num_partitions: int) -> str:
    """Query for the least key of each of ``num_partitions`` equal shares of the rows of ``sql``, in order of the key."""
    shares = f"SELECT {key} AS k, NTILE({num_partitions}) OVER (ORDER BY {key}) AS share_no FROM ({sql}) b WHERE {key} IS NOT NULL"
    return f"SELECT MIN(k) AS range_start FROM ({shares}) s GROUP BY share_no"


def range_predicates(starts: list[int], key: str) -> list[str]:
    """Conditions that put every row into exactly one range, given the keys at which ranges start.

    A key that fills several shares starts one range only.  Without starts, one condition takes all rows.
    """
    inner = sorted(set(starts))[1:]
    if not inner:
        return ["1 = 1"]
    between = [f"{key} >= {low} AND {key} < {high}" for low, high in zip(inner, inner[1:])]
    return [f"{key} < {inner[0]} OR {key} IS NULL", *between, f"{key} >= {inner[-1]}"]


def read_query(spark: SparkSession, source: JdbcSource | CatalogSource, sql: str, key: str,
               num_partitions: int = 8, fetch_size: int = FETCH_SIZE) -> DataFrame:
    """The result of ``sql`` read in parallel ranges of ``key``, with the database's column labels."""
    if isinstance(source, CatalogSource):
        return spark.sql(sql).repartitionByRange(num_partitions, key)
    props = {**source.properties, "fetchsize": str(fetch_size)}
    starts = spark.read.jdbc(source.url, f"({range_starts_sql(sql, key, num_partitions)}) r", properties=props)
    # one row for each range
    predicates = range_predicates([int(row[0]) for row in starts.collect()], key)
    return spark.read.jdbc(source.url, f"({sql}) q", predicates=predicates, properties=props)


def query_lowercase(spark: SparkSession, source: JdbcSource | CatalogSource, sql: str, key: str,
                    num_partitions: int = 8, fetch_size: int = FETCH_SIZE) -> DataFrame:
    """:func:`read_query` with lower-cased labels; when two labels collide the later column is kept."""
    return lowercase_labels(read_query(spark, source, sql, key, num_partitions, fetch_size))
