"""Read and write request files: headerless CSV lists of customers to score, with lines such as ``0,200013.0``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.ordering import with_global_position
from tillwise.sources.files import FILE_NAME_EXPR


def write_requests(customers: DataFrame, path: str) -> None:
    """Write the given distinct customers in ascending ID order, with a 0-based index."""
    indexed_df = with_global_position(
        customers.select("customer_id"), ["customer_id"], "list_pos"
    )
    indexed_df.selectExpr(
        "list_pos", "concat(customer_id, '.0') AS customer_id"
    ).write.csv(path)


def _parse_integer(col_name: str) -> Column:
    """Parse an integer with an optional '.0' suffix, without casting through float; anything else becomes null."""
    return (
        F.regexp_extract(col_name, r"^\s*(-?[0-9]+)(?:[.]0*)?\s*$", 1)
        .try_cast("bigint")
        .alias(col_name)
    )


def read_requests(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read the ``list_pos`` and ``customer_id`` of every line, along with its source ``file_name``."""
    raw_df = spark.read.schema("list_pos string, customer_id string").csv(path)
    return raw_df.select(
        F.expr(FILE_NAME_EXPR),
        _parse_integer("list_pos"),
        _parse_integer("customer_id"),
    )
