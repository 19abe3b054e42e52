"""Customer profiles: per-customer invoice statistics, computed in a single aggregation."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import aggregate_by_key
from tillwise.schemas import (
    BUCKET_SAVINGS_COLUMNS,
    BUCKET_SPEND_COLUMNS,
    DAYPART_SPEND_COLUMNS,
    INVOICES_SCHEMA,
    LABEL_COLUMNS,
    MONEY_TYPE,
    MONTHS,
    WEEKDAY_SPEND_COLUMNS,
)
from tillwise.scratch import materialize

# Target number of invoices per aggregation task. Each customer in a task needs a few kilobytes of memory.
INVOICES_PER_TASK = 100_000
# Below this amount, money converts losslessly between decimals, integer ten-thousandths and doubles.
MAX_UNIT_AMOUNT = 1e11


@dataclass(frozen=True)
class Measure:
    """A per-invoice SQL expression over the ledger, and the statistics computed from it for a profile.

    With ``in_units``, money is aggregated as integer ten-thousandths, which is much faster than using wide decimals.
    """

    name: str
    source: str
    statistics: tuple[str, ...]
    kind: str = MONEY_TYPE
    in_units: bool = False

    def sql(self, template: str) -> str:
        """Render an aggregate over ``with_unit_columns`` output. ``{exact}`` and ``{real}`` rescale units to money."""
        if self.in_units:
            return template.format(
                name=self.name,
                source=f"{self.name}_units",
                exact=" * 0.0001BD",
                real=" / 10000D",
            )
        return template.format(name=self.name, source=self.source, exact="", real="")

    def fields(self) -> dict[str, str]:
        """Return this measure's profile columns and types. Sum, min and max keep its type, so they stay exact."""
        return {
            f"{self.name}_{stat}": "double" if stat in ("mean", "std") else self.kind
            for stat in self.statistics
        }


def get_measure_fields(measures: Sequence[Measure]) -> dict[str, str]:
    """Return the profile columns and types for all the given measures."""
    return {
        name: dtype for measure in measures for name, dtype in measure.fields().items()
    }


def optimize_money_measures(
    measures: Sequence[Measure], invoices: DataFrame
) -> Sequence[Measure]:
    """Switch money measures to integer units, unless a customer's amounts are too large to convert losslessly.

    ``invoices`` must be materialized, and each money measure must evaluate to one of an invoice's amounts, or 0.
    """
    abs_amount_exprs = ", ".join(
        f"abs(double({name}))"
        for name, dtype in INVOICES_SCHEMA.items()
        if dtype == MONEY_TYPE
    )
    customer_amounts_df = invoices.groupBy("customer_id").agg(
        F.expr(f"sum(greatest({abs_amount_exprs})) AS amount")
    )
    if (
        customer_amounts_df.agg(F.max("amount")).collect()[0][0] or 0
    ) >= MAX_UNIT_AMOUNT:
        return measures
    return [
        replace(measure, in_units=measure.kind == MONEY_TYPE) for measure in measures
    ]


def with_unit_columns(invoices: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Add ``<name>_units`` for each measure that is aggregated in integer units."""
    unit_exprs = [
        f"bigint(rint(double({m.source}) * 10000)) AS {m.name}_units"
        for m in measures
        if m.in_units
    ]
    return invoices.selectExpr("*", *unit_exprs)


_ALL_STATS = ("sum", "mean", "min", "max", "std")
_STATS_WITHOUT_SUM = ("mean", "min", "max", "std")
_STATS_WITHOUT_MIN_MAX = ("sum", "mean", "std")

SPENT = Measure("spent", "total", _ALL_STATS)
SAVINGS = Measure("savings", "savings", _ALL_STATS)
CANCELLED = Measure("cancelled", "cancelled_amount", _ALL_STATS)
ORDER_GAP = Measure("order_gap", "order_gap", _STATS_WITHOUT_SUM, "int")
DISCOUNT = Measure("discount", "discount", _STATS_WITHOUT_SUM, "double")

SCORING_MEASURES = tuple(
    replace(measure, statistics=("sum",)) for measure in (SPENT, SAVINGS, CANCELLED)
)
BASIC_MEASURES = (SPENT, SAVINGS, CANCELLED, ORDER_GAP, DISCOUNT)
BEHAVIOUR_MEASURES = (
    *(
        Measure(name, name, _ALL_STATS)
        for name in BUCKET_SPEND_COLUMNS + BUCKET_SAVINGS_COLUMNS
    ),
    *(
        Measure(name, name, _STATS_WITHOUT_MIN_MAX)
        for name in DAYPART_SPEND_COLUMNS + WEEKDAY_SPEND_COLUMNS
    ),
)
FULL_MEASURES = BASIC_MEASURES + BEHAVIOUR_MEASURES
MONTH_MEASURES = tuple(
    Measure(
        f"month_spend_{k}",
        f"if(month(invoice_ts) = {k}, total, 0)",
        _STATS_WITHOUT_MIN_MAX,
    )
    for k in MONTHS
)

BASIC_FEATURES = {
    "recency": "int",
    "frequency": "bigint",
    **get_measure_fields(BASIC_MEASURES),
    "cancel_ratio": "double",
}
FEATURES = {**BASIC_FEATURES, **get_measure_fields(BEHAVIOUR_MEASURES)}

# Schema of the labelled snapshots as read by the ML jobs, with money as doubles.
PANEL_SCHEMA = {
    "customer_id": "bigint",
    "snapshot_date": "date",
    "last_invoice_ts": "timestamp_ntz",
    **{
        name: "double" if dtype == MONEY_TYPE else dtype
        for name, dtype in FEATURES.items()
    },
    **dict.fromkeys(LABEL_COLUMNS, "int"),
}

# The most informative features for describing a segment, grouped by category.
FEATURE_GROUPS = {
    "general": [
        "recency",
        "frequency",
        "spent_mean",
        "spent_sum",
        "order_gap_mean",
        "order_gap_std",
        "cancelled_sum",
    ],
    "habit": [f"{name}_mean" for name in BUCKET_SPEND_COLUMNS + BUCKET_SAVINGS_COLUMNS],
    "time": [f"{name}_mean" for name in DAYPART_SPEND_COLUMNS + WEEKDAY_SPEND_COLUMNS],
}

_STATISTIC_TEMPLATES = {
    "sum": "sum({source}){exact}",
    "mean": "double(sum({source})){real} / count(*)",
    "min": "min({source}){exact}",
    "max": "max({source}){exact}",
    "std": "coalesce(stddev_samp(double({source}){real}), 0)",
}


def summarize_customers(
    invoices: DataFrame,
    measures: Sequence[Measure],
    by: Sequence[str] = (),
    source: DataFrame | None = None,
) -> DataFrame:
    """Compute and materialize each customer's ``last_invoice_ts``, ``frequency`` and measure statistics.

    Cancellations count as invoices, and a single invoice has a standard deviation of 0.

    With many measures, a partial aggregate is several times larger than an invoice row. Pass the materialized table
    that the invoices derive from as ``source`` to shuffle the invoices instead, except those of skewed customers.
    """
    invoices = with_unit_columns(invoices, measures)
    agg_exprs = ["max(invoice_ts) AS last_invoice_ts", "count(*) AS frequency"]
    for measure in measures:
        for statistic, (name, dtype) in zip(
            measure.statistics, measure.fields().items()
        ):
            agg_exprs.append(
                f"CAST({measure.sql(_STATISTIC_TEMPLATES[statistic])} AS {dtype}) AS {name}"
            )

    def aggregate_customers(df: DataFrame) -> DataFrame:
        return df.groupBy(*by, "customer_id").agg(*map(F.expr, agg_exprs))

    if source is None:
        return materialize(aggregate_customers(invoices))
    return materialize(
        aggregate_by_key(
            invoices, "customer_id", aggregate_customers, INVOICES_PER_TASK, source
        )
    )


def build_stat_array_exprs(prefix: str, measures: Sequence[Measure]) -> list[str]:
    """Build select expressions that pack the measures into one array per statistic, such as ``amount_sum``."""
    columns_by_stat = {
        stat: [f"{m.name}_{stat}" for m in measures if stat in m.statistics]
        for stat in _ALL_STATS
    }
    return [
        f"array({', '.join(names)}) AS {prefix}_{stat}"
        for stat, names in columns_by_stat.items()
        if names
    ]


def build_stats_text_expr(measures: Sequence[Measure]) -> str:
    """Build a select expression that concatenates all measure statistics into a comma-separated ``statistics_text``."""
    return f"concat_ws(',', {', '.join(f'string({name})' for name in get_measure_fields(measures))}) AS statistics_text"


# The full profile in 22 columns instead of 107: amounts other than spend are packed into arrays.
COMPACT_LAYOUT_EXPRS = (
    *SPENT.fields(),
    *build_stat_array_exprs("amount", [SAVINGS, CANCELLED, *BEHAVIOUR_MEASURES]),
    *ORDER_GAP.fields(),
    *DISCOUNT.fields(),
)


def build_profile_exprs(statistics: Iterable[str]) -> list[str]:
    """Build the select expressions for a full profile from those for the measure statistics."""
    return ["last_invoice_ts", "recency", "frequency", *statistics, "cancel_ratio"]


# Schema of the full panel's CSV export, in file column order.
EXPORTED_PANEL_SCHEMA = {
    name: (PANEL_SCHEMA | FEATURES)[name]
    for name in (
        "customer_id",
        "snapshot_date",
        *build_profile_exprs(get_measure_fields(FULL_MEASURES)),
        *LABEL_COLUMNS,
    )
}
