"""Exact descriptive statistics for summaries, box plots, histograms and heat maps.

Most functions take the long format of ``ranking.unpivot_measures``, so that several measures share each
pass. They scan the input more than once, so it should come from materialized tables.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import join_group_summary
from tillwise.operators.ranking import (
    QUARTILES,
    compute_quantiles,
    approximate_order_statistics,
)
from tillwise.schemas import MONEY_TYPE
from tillwise.scratch import materialize


def union_tables(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def count_values(values_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Materialize each group's distinct values, as exact decimals, with their counts as ``weight``."""
    return materialize(
        values_df.groupBy(*by, F.expr(f"CAST(value AS {MONEY_TYPE}) AS value")).agg(
            F.expr("count(*) AS weight")
        )
    )


def compute_summary_stats(values_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles per group."""
    counts_df = count_values(values_df, by)
    # Center on the median to keep deviations small and avoid catastrophic cancellation in the sum of squares.
    deviation = "double(value - median)"
    sum_of_squares = f"sum(weight * {deviation} * {deviation}) - pow(sum(weight * {deviation}), 2) / value_count"
    agg_exprs = [
        "double(sum(value * weight)) / value_count AS mean",
        f"sqrt(try_divide({sum_of_squares}, value_count - 1)) AS std",
        "double(min(value)) AS min_value",
        "double(max(value)) AS max_value",
    ]
    with_quartiles_df = join_group_summary(
        counts_df, compute_quantiles(counts_df, by, weight="weight"), by
    )
    summary_df = with_quartiles_df.groupBy(*by, "value_count", *QUARTILES).agg(
        *map(F.expr, agg_exprs)
    )
    quartile_exprs = [f"double({name}) AS {name}" for name in QUARTILES]
    return summary_df.selectExpr(
        *by, "value_count", "mean", "std", "min_value", *quartile_exprs, "max_value"
    )


def compute_box_plot_stats(values_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers at the most extreme values within the 1.5 IQR fences, and the outlier count."""
    counts_df = count_values(values_df, by)
    within_fences = "2 * value BETWEEN 5 * q1 - 3 * q3 AND 5 * q3 - 3 * q1"
    agg_exprs = [
        f"min(value) FILTER (WHERE {within_fences}) AS whisker_low",
        f"max(value) FILTER (WHERE {within_fences}) AS whisker_high",
        f"sum(if({within_fences}, 0, weight)) AS outliers",
    ]
    with_quartiles_df = join_group_summary(
        counts_df, compute_quantiles(counts_df, by, weight="weight"), by
    )
    box_stats_df = with_quartiles_df.groupBy(*by, "value_count", *QUARTILES).agg(
        *map(F.expr, agg_exprs)
    )
    return box_stats_df.withColumns(
        {name: F.expr(f"double({name})") for name in QUARTILES}
    )


def histograms(
    values_df: DataFrame, bins: Mapping[str, int], by: Sequence[str] = ()
) -> DataFrame:
    """Compute equal-width histograms with ``bins[measure]`` bins, including empty bins.

    The last bin includes its upper edge, and all groups in ``by`` share their measure's bin edges.
    A constant measure gets a range of width 1 centered on its value.
    """
    bin_count_cases = " ".join(
        f"WHEN '{measure}' THEN {count}" for measure, count in bins.items()
    )
    margin = "if(min(value) = max(value), 0.5, 0)"
    ranges_df = values_df.groupBy("measure").agg(
        F.expr(f"min(value) - {margin} AS low"),
        F.expr(f"max(value) + {margin} AS high"),
        F.expr(f"CASE measure {bin_count_cases} END AS bins"),
    )
    group_cols = ["measure", *by, "low", "high", "bins"]
    bin_counts_df = (
        join_group_summary(values_df, ranges_df, ["measure"])
        .groupBy(
            *group_cols,
            F.expr(
                "int(least((bins * (value - low)) div (high - low) + 1, bins)) AS bin"
            ),
        )
        .agg(F.expr("count(*) AS size"))
        .groupBy(*group_cols)
        .agg(F.expr("map_from_entries(collect_list(struct(bin, size))) AS sizes"))
    )
    return bin_counts_df.selectExpr(
        "*", "explode(sequence(1, bins)) AS bin"
    ).selectExpr(
        "measure",
        *by,
        "bin",
        "double(low * bins + (high - low) * (bin - 1)) / bins AS bin_low",
        "double(low * bins + (high - low) * bin) / bins AS bin_high",
        "coalesce(try_element_at(sizes, bin), 0) AS value_count",
    )


def approximate_percentiles(values_df: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate percentiles 1 to 99 of each measure, with a relative rank error of at most 1 / ``accuracy``.

    Every estimate is an observed value. Only per-cell counts are shuffled, never the distinct values.
    """
    positions = [f"(n - 1) * {percent} div 100" for percent in range(1, 100)]
    order_stats_df = approximate_order_statistics(
        values_df.withColumn("value", F.col("value").cast(MONEY_TYPE)),
        ["measure"],
        positions,
        accuracy,
    )
    return order_stats_df.selectExpr(
        "measure", "target + 1 AS pct", "value AS estimate"
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered column pair in one pass, using rows where both are non-null.

    The correlation is null if either column is constant on those rows.
    """
    pair_exprs = []
    for col_a, col_b in product(columns, repeat=2):
        x, y = (f"double({name})" for name in sorted([col_a, col_b]))
        non_null_filter = f"FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"
        has_variance = f"min({x}) {non_null_filter} < max({x}) {non_null_filter} AND min({y}) {non_null_filter} < max({y}) {non_null_filter}"
        pearson = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) {non_null_filter} * stddev_pop({y}) {non_null_filter})"
        pair_exprs.append(
            f"""struct('{col_a}' AS var_a, '{col_b}' AS var_b, count(*) {non_null_filter} AS pair_count,
                if({has_variance}, greatest(-1, least(1, {pearson})), NULL) AS correlation)"""
        )
    return df.selectExpr(f"array({', '.join(pair_exprs)}) AS pairs").selectExpr(
        "inline(pairs)"
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows, nulls and distinct non-null values of each column in one pass."""
    profile_exprs = [
        f"""struct('{name}' AS column_name, count(*) AS row_count,
            count_if({name} IS NULL) AS null_count, count(DISTINCT {name}) AS distinct_count)"""
        for name in columns
    ]
    return df.selectExpr(f"array({', '.join(profile_exprs)}) AS entries").selectExpr(
        "inline(entries)"
    )


def compute_group_means(
    df: DataFrame,
    group_col: str,
    array_col: str,
    feature_names: Sequence[str],
    min_rows: int = 26,
) -> DataFrame:
    """Compute the element-wise mean of ``array_col`` per group of at least ``min_rows`` rows, and overall as 'all'.

    The result has the group as a string, ``feature`` (the element's name), ``row_count`` and ``mean``.
    """
    sums_df = (
        df.selectExpr(group_col, f"posexplode({array_col}) AS (entry, value)")
        .groupBy(group_col, "entry")
        .agg(F.expr("count(*) AS size"), F.expr("sum(value) AS total"))
    )
    feature_expr = (
        f"array({', '.join(repr(name) for name in feature_names)})[entry] AS feature"
    )
    return (
        sums_df.selectExpr(
            f"explode(array(string({group_col}), 'all')) AS {group_col}",
            feature_expr,
            "size",
            "total",
        )
        .groupBy(group_col, "feature")
        .agg(F.expr("sum(size) AS row_count"), F.expr("sum(total) / sum(size) AS mean"))
        .filter(f"row_count >= {min_rows} OR {group_col} = 'all'")
    )
