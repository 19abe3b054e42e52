"""Exact order statistics, quantiles and rank buckets, computed without sorting or shuffling the input rows.

The first pass counts values in narrow log-scale histogram cells to locate the cell containing each
target rank. Further passes split oversized cells into equal-width subcells between their minimum and
maximum. The last pass counts the distinct values in the few remaining cells. Every pass uses map-side
aggregation, so skew (such as one value in a third of the rows) adds no cost, and no window sorts more
than ``CELL_ROWS`` values.

The input is scanned at least twice and should be materialized. The grouping keys in ``by`` must be
low-cardinality and non-null, such as dates, hours or the files of one load, because a few rows per
group are collected to the driver.
"""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.joins import join_group_summary
from tillwise.schemas import create_small_df

CELLS_PER_LOG_UNIT = 64
# A cell with more than CELL_ROWS rows is split into SUBCELLS subcells, unless all its values are equal.
CELL_ROWS, SUBCELLS = 200_000, 1024
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def unpivot_measures(
    df: DataFrame, measures: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to the long format used for statistics: one (``measure``, ``value``) row per non-null value."""
    return df.unpivot(list(keep), list(measures), "measure", "value").filter(
        "value IS NOT NULL"
    )


def compute_order_statistics(
    values_df: DataFrame, by: Sequence[str], positions: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Return the ``value`` at each zero-based position of each group's sorted values.

    ``positions`` are SQL expressions over the group size ``n``, and ``weight`` is each row's frequency
    weight. Each result row also has the grouping keys, ``target`` (the index into ``positions``), ``n``,
    and the number of values less than its value (``below``) and less than or equal to it (``through``).
    """
    positions_expr = _build_positions_array_expr(positions)
    values_df, cells_df = _refine_cell_ranges(
        values_df, by, positions_expr, weight, str(CELL_ROWS)
    )
    cumulative_count = F.sum("ties").over(
        Window.partitionBy(*by, "before").orderBy("value")
    )
    return (
        _filter_to_cell_ranges(values_df, cells_df, by)
        .groupBy(*by, "before", "n", "value")
        .agg(F.expr(f"sum({weight}) AS ties"))
        .withColumn("through", F.col("before") + cumulative_count)
        .selectExpr(
            *by,
            "n",
            "value",
            "through - ties AS below",
            "through",
            f"posexplode({positions_expr}) AS (target, position)",
        )
        .filter("position >= below AND position < through")
        .drop("position")
    )


def approximate_order_statistics(
    values_df: DataFrame, by: Sequence[str], positions: Sequence[str], accuracy: int
) -> DataFrame:
    """Return an observed ``value`` within n / ``accuracy`` ranks of the position, per group and ``target``."""
    _, cells_df = _refine_cell_ranges(
        values_df, by, _build_positions_array_expr(positions), "1", f"n div {accuracy}"
    )
    candidates_df = cells_df.selectExpr(
        "*",
        "low AS value",
        f"posexplode({_build_positions_array_expr(positions)}) AS (target, position)",
    )
    return candidates_df.filter(
        "position >= before AND position < before + size"
    ).select(*by, "target", "value")


def _build_positions_array_expr(positions: Sequence[str]) -> str:
    return f"array({', '.join(f'bigint({position})' for position in positions)})"


def _filter_to_cell_ranges(
    values_df: DataFrame, cells_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    return values_df.join(F.broadcast(cells_df), [*by, "cell"]).filter(
        "value BETWEEN low AND high"
    )


def _refine_cell_ranges(
    values_df: DataFrame,
    by: Sequence[str],
    positions_expr: str,
    weight: str,
    max_rows_expr: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the values with their log-scale ``cell``, and the [``low``, ``high``] ranges containing target positions.

    Each range has one distinct value or at most ``max_rows_expr`` rows. ``size`` counts the values in
    the range and ``before`` counts those below it.
    """
    cell_expr = f"floor({CELLS_PER_LOG_UNIT} * signum(double(value)) * log1p(abs(double(value)) * 1e9))"
    values_df = values_df.withColumn("cell", F.expr(cell_expr))
    agg_exprs = [
        f"sum({weight}) AS size",
        "count(*) AS row_count",
        "min(value) AS low",
        "max(value) AS high",
    ]
    cell_stats_df = values_df.groupBy(*by, "cell").agg(*map(F.expr, agg_exprs))
    cell_stats_df = cell_stats_df.withColumns(
        {"before": F.lit(0), "n": F.sum("size").over(Window.partitionBy(*by))}
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy(*by, "before").orderBy("low")
    )
    final_cells = []
    while True:
        cells_df = (
            cell_stats_df.withColumn(
                "before", F.col("before") + cumulative_count - F.col("size")
            )
            .filter(
                f"exists({positions_expr}, position -> position >= before AND position < before + size)"
            )
            .withColumn(
                "is_crowded",
                F.expr(
                    f"row_count > {max_rows_expr} AND low < high AND NOT isnan(double(high))"
                ),
            )
        )
        target_cells, schema = cells_df.collect(), dict(cells_df.dtypes)
        final_cells += [cell for cell in target_cells if not cell.is_crowded]
        oversized_cells = [cell for cell in target_cells if cell.is_crowded]
        if not oversized_cells:
            return values_df, create_small_df(
                values_df.sparkSession, final_cells, schema
            )
        in_range_df = _filter_to_cell_ranges(
            values_df,
            create_small_df(values_df.sparkSession, oversized_cells, schema),
            by,
        )
        subcell = F.expr(
            f"floor({SUBCELLS} * double(value - low) / double(high - low)) AS piece"
        )
        cell_stats_df = (
            in_range_df.groupBy(*by, "cell", "before", "n", subcell)
            .agg(*map(F.expr, agg_exprs))
            .select(cell_stats_df.columns)
        )


def compute_quantiles(
    values_df: DataFrame,
    by: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES,
    weight: str = "1",
) -> DataFrame:
    """Return each group's ``value_count`` and one quantile per probability ``p``, interpolated at position p(n - 1).

    Decimal and integer inputs produce exact decimals.
    """
    fractional_positions = [
        f"{probability}BD * (n - 1)" for probability in probabilities.values()
    ]
    positions = [
        f"{round_func}({position})"
        for position in fractional_positions
        for round_func in ("floor", "ceil")
    ]
    quantile_cols = []
    for index, (name, position) in enumerate(zip(probabilities, fractional_positions)):
        low, high = (
            f"max(value) FILTER (WHERE target = {target})"
            for target in (2 * index, 2 * index + 1)
        )
        quantile_cols.append(
            F.expr(f"{low} + ({high} - {low}) * ({position} % 1) AS {name}")
        )
    order_stats_df = compute_order_statistics(values_df, by, positions, weight)
    return (
        order_stats_df.groupBy(*by, "n")
        .agg(*quantile_cols)
        .withColumnRenamed("n", "value_count")
    )


def compute_bucket_boundaries(
    population: DataFrame,
    measures: Sequence[str],
    num_buckets: int,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group with the mid-rank bucket boundaries of each measure.

    Among n values, a value with L values below it and E at or below it is assigned to bucket
    ceil(num_buckets * (L + E) / 2n), so ties share a bucket. The rule is monotonic in the value, so
    boundary j is fully described by the value at position nj / num_buckets (``<measure>_cut_j``) and by
    whether that value itself falls above the boundary (``<measure>_above_j``).
    """
    values_df = unpivot_measures(population, measures, [*by, weight] if weight else by)
    positions = [
        f"n * {boundary} div {num_buckets}" for boundary in range(1, num_buckets)
    ]
    dtypes, agg_exprs = dict(population.dtypes), []
    for measure, j in product(measures, range(1, num_buckets)):
        filter_clause = f"FILTER (WHERE measure = '{measure}' AND target = {j - 1})"
        agg_exprs.append(
            f"CAST(max(value) {filter_clause} AS {dtypes[measure]}) AS {measure}_cut_{j}"
        )
        agg_exprs.append(
            f"max({num_buckets} * (below + through) > 2 * n * {j}) {filter_clause} AS {measure}_above_{j}"
        )
    return (
        compute_order_statistics(values_df, [*by, "measure"], positions, weight or "1")
        .groupBy(*by)
        .agg(*map(F.expr, agg_exprs))
    )


def build_bucket_expr(measure: str, num_buckets: int) -> str:
    """Build the SQL expression for the 1-based bucket of a row already joined to its group's boundaries."""
    when_clauses = " ".join(
        f"WHEN if({measure}_above_{j}, {measure} < {measure}_cut_{j}, {measure} <= {measure}_cut_{j}) THEN {j}"
        for j in range(1, num_buckets)
    )
    return f"CASE {when_clauses} WHEN {measure} IS NOT NULL THEN {num_buckets} END"


def apply_bucket_boundaries(
    df: DataFrame,
    boundaries_df: DataFrame,
    measures: Mapping[str, str],
    num_buckets: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a bucket column for each entry of ``measures``, which maps output column names to measures."""
    bucket_exprs = [
        f"{build_bucket_expr(measure, num_buckets)} AS {name}"
        for name, measure in measures.items()
    ]
    return join_group_summary(df, boundaries_df, by).selectExpr(
        *df.columns, *bucket_exprs
    )


def with_buckets(
    df: DataFrame, measures: Mapping[str, str], num_buckets: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add mid-rank buckets using boundaries computed from ``df`` itself. Null values get a null bucket."""
    return apply_bucket_boundaries(
        df,
        compute_bucket_boundaries(df, list(measures.values()), num_buckets, by),
        measures,
        num_buckets,
        by,
    )
