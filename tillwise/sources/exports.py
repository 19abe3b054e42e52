"""Parquet and CSV exports for downstream consumers. Writers never overwrite: an existing path is an error."""

from collections.abc import Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.concurrency import map_concurrently
from tillwise.schemas import Fields, to_ddl

# RFC 4180 with a header, preserving whitespace and microsecond precision.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
# Gzip is not splittable, so keep each file small enough for a single task to read.
GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 250_000,
}
# Parquet row group size. A task buffers this many bytes for each open file.
ROW_GROUP_BYTES = 8 * 2**20

_MAX_WRITERS_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_writer_conf_lock = Lock()


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet and read it back, so later actions do not recompute it."""
    df.write.parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_partitioned_parquet(
    df: DataFrame, path: str, partition_column: str, max_open_writers: int
) -> DataFrame:
    """Like ``write_parquet``, but partitioned by ``partition_column`` with up to ``max_open_writers`` writers per task.

    With a single writer, each task would first sort its whole split. Concurrent writers can only be
    enabled through a session config, which is overridden for the duration of the write.
    """
    conf = df.sparkSession.conf
    with _writer_conf_lock:
        previous_max_writers = conf.get(_MAX_WRITERS_CONF_KEY)
        conf.set(_MAX_WRITERS_CONF_KEY, max_open_writers)
        try:
            df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
                path, partitionBy=partition_column
            )
        finally:
            conf.set(_MAX_WRITERS_CONF_KEY, previous_max_writers)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_tables(folder: str, **tables: DataFrame) -> list[DataFrame]:
    """Write the tables concurrently, each to a subdirectory with its name, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    return map_concurrently(
        spark, lambda name: write_parquet(tables[name], f"{folder}/{name}"), tables
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files, each with a header."""
    df.write.options(**CSV_OPTIONS).csv(path)


def write_preformatted_csv(
    df: DataFrame, header: Sequence[str], path: str, gzip: bool = False
) -> None:
    """Write numbers and timestamps as CSV, where a column may hold several fields already joined by commas.

    Number formatting dominates the cost of an export, so this lets callers format repeated values only once.
    """
    field_exprs = ", ".join(f"coalesce(string({name}), '')" for name in df.columns)
    lines_df = df.select(
        F.expr(f"concat_ws(',', {field_exprs})").alias(",".join(header))
    )
    # With a single column and a tab delimiter, each line is written verbatim, without quoting.
    lines_df.write.options(**CSV_OPTIONS, **(GZIP_OPTIONS if gzip else {})).csv(
        path, sep="\t"
    )


def read_csv(spark: SparkSession, path: str, schema: Fields) -> DataFrame:
    """Read an exported CSV directory, failing on any header or value that does not match the schema.

    Strings may contain line breaks, so files with string columns are read in multiline mode and are not split.
    """
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "multiLine": "string" in schema.values(),
    }
    # With a null marker that never occurs, an unquoted empty field is null while a quoted one stays an empty string.
    return (
        spark.read.schema(to_ddl(schema))
        .options(**CSV_OPTIONS, **strict_options)
        .csv(path, nullValue="\0")
    )
