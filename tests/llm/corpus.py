"""Small test corpora and helpers. All words, ids and addresses are synthetic."""

import random
import re
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY = [
    "".join(syllables)
    for syllables in product("ba ke lo mü ni ra su té vo zi".split(), repeat=3)
]
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "_0 _1 _salt _salts _range document verdict cut edges dropped lines key major minor range rank bucket position "
    "component tokens hashes conversation logged host vote prior count a.b"
).split()


def random_text(num_words: int, seed: int) -> str:
    """Generate a text of random words. Texts from different seeds have no passage in common."""
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str) -> str:
    return text.encode().lower().decode()


# Null, empty and blank texts, special characters, very long texts and words, duplicate rows, duplicate and extreme ids.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f "),
    (9004, "İstanbul ẞ     日本語の文 😀 \x00 \x1c x"),
    (9005, random_text(120_000, 9005)),
    (9006, "y" * 600_000),
    (9007, random_text(60, 9007)),
    (9007, random_text(60, 9007)),
    (9008, random_text(50, 9008)),
    (9008, random_text(50, 9009)),
    (None, random_text(40, 9010)),
    (None, None),
    (2**63 - 1, "one"),
    (-(2**63), "one two"),
]


def create_df(spark: SparkSession, rows: list[tuple], **column_types: str) -> DataFrame:
    """Create a DataFrame with three partitions from tuples. The columns default to ``doc_id`` and ``text``."""
    column_types = column_types or {"doc_id": "int64", "text": "string"}
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows],
        pa.schema(list(column_types.items())),
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add a literal column for each conflicting or extra name, with the name as its value."""
    return df.select(
        "*",
        *[F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)],
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_conflicting_columns_preserved(records: list[dict]) -> None:
    assert records and all(
        row[name] == name for row in records for name in CONFLICTING_COLUMNS
    )


def to_sorted_tuples(rows, *columns: str) -> list[tuple]:
    """Convert rows to sorted tuples for order-independent comparison, selecting ``columns`` if given."""
    return sorted(
        (
            tuple(row[name] for name in columns) if columns else tuple(row)
            for row in rows
        ),
        key=repr,
    )
