"""Synthetic order lines for partitioning tests."""


def make_duplicate_lines(spark, invoice_no_expr: str = "string(id div 20)"):
    """Generate 20,000 valid order lines across two files, with each line appearing twice."""
    return spark.range(40_000, numPartitions=2).selectExpr(
        "id AS line_seq",
        f"{invoice_no_expr} AS invoice_no",
        "string(id div 2) AS stock_code",
        "'mug' AS description",
        "1 AS quantity",
        "TIMESTAMP_NTZ '2011-01-01 09:00:00' AS invoice_ts",
        "CAST(2 AS decimal(12,4)) AS unit_price",
        "7L AS customer_id",
        "'United Kingdom' AS country",
        "id div 20 % 2 AS file_no",
    )
