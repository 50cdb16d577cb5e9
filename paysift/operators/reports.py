"""Dashboard aggregates and laundering rate breakdowns. All functions expect valid payments."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions.numbers import zero_if_null, percentage
from paysift.functions.payment import is_cross_currency, is_night
from paysift.functions.rows import explode_rows
from paysift.functions.validity import is_laundering
from paysift.operators.distributed.quantiles import exact_quantile
from paysift.sources.scratch import ScratchTable

# Per-class clipping quantile and bin count for the amount histogram.
CLIP_QUANTILE = 0.99
HISTOGRAM_BINS = 50

REPORTED_QUANTILES: Mapping[str, float] = {
    "p50_amount": 0.5,
    "p90_amount": 0.9,
    "p99_amount": 0.99,
}


def compute_payment_totals(payments: DataFrame) -> DataFrame:
    """Return one row with the total payment count, laundering count and laundering percentage."""
    total = F.count("*")
    laundering = F.count_if(is_laundering())
    return payments.agg(
        total.alias("total_transactions"),
        laundering.alias("laundering_transactions"),
        percentage(laundering, total).alias("laundering_pct"),
    )


def compute_class_distribution(payments: DataFrame) -> DataFrame:
    """Return the count and percentage of legitimate and laundering payments as two rows, even for empty input."""
    total = F.col("total_transactions")
    laundering = F.col("laundering_transactions")
    class_counts = {"Legitimate": total - laundering, "Laundering": laundering}
    rows = [
        {
            "class_name": name,
            "payment_count": count,
            "share_pct": percentage(count, total),
        }
        for name, count in class_counts.items()
    ]
    return compute_payment_totals(payments).select(explode_rows(*rows))


def compute_amount_range_by_class(payments: DataFrame) -> DataFrame:
    """Compute the minimum, exact 99th percentile and maximum amount for labels 0 and 1."""
    return exact_quantile(
        _filter_binary_labels(payments), ["is_laundering"], "amount_paid", CLIP_QUANTILE
    ).select(
        "is_laundering",
        F.col("size").alias("payment_count"),
        F.col("minimum").alias("min_amount"),
        F.col("quantile").alias("p99_amount"),
        F.col("maximum").alias("max_amount"),
    )


def compute_amount_quantiles(payments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate amount quantiles per label and currency in one pass, with relative rank error up to 1 / accuracy."""
    sketch = F.percentile_approx(
        "amount_paid", list(REPORTED_QUANTILES.values()), accuracy
    )
    quantiles = [
        sketch[index].alias(name) for index, name in enumerate(REPORTED_QUANTILES)
    ]
    grouped = _filter_binary_labels(payments).groupBy(
        "is_laundering", "payment_currency"
    )
    return grouped.agg(F.count("*").alias("payment_count"), *quantiles)


def compute_amount_histogram(
    payments: DataFrame, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute a density histogram of each label's amounts, clipped at its 99th percentile. Includes empty bins."""
    # Use a range of width 1, centred on the value, when all clipped amounts in a class are equal.
    padding = F.when(F.col("min_amount") == F.col("p99_amount"), 0.5).otherwise(0.0)
    low = F.col("min_amount") - padding
    high = F.col("p99_amount") + padding
    bin_specs = ScratchTable(
        compute_amount_range_by_class(payments).select(
            "is_laundering",
            F.col("payment_count").alias("class_size"),
            "p99_amount",
            low.alias("low"),
            ((high - low) / bins).alias("width"),
        )
    )

    def bin_edge(index: Column) -> Column:
        return F.col("low") + index * F.col("width")

    # Floating-point division can be off by one bin for an amount on an edge, so correct against the reported edges.
    amount = F.least("amount_paid", "p99_amount")
    raw_bin = zero_if_null(F.floor(F.try_divide(amount - F.col("low"), F.col("width"))))
    corrected_bin = F.when(amount < bin_edge(raw_bin), raw_bin - 1).when(
        amount >= bin_edge(raw_bin + 1), raw_bin + 1
    )
    counts = (
        payments.join(bin_specs.broadcast_if_few(), "is_laundering")
        .groupBy(
            "is_laundering",
            F.least(corrected_bin.otherwise(raw_bin), F.lit(bins - 1))
            .cast("int")
            .alias("bin"),
        )
        .count()
    )
    return (
        bin_specs.rows.withColumn(
            "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
        )
        .join(counts, ["is_laundering", "bin"], "left")
        .select(
            "is_laundering",
            "bin",
            bin_edge(F.col("bin")).alias("bin_low"),
            bin_edge(F.col("bin") + 1).alias("bin_high"),
            zero_if_null("count").alias("payment_count"),
            F.try_divide(
                zero_if_null("count") / F.col("class_size"), F.col("width")
            ).alias("density"),
        )
    )


def compute_laundering_rate_by_segment(payments: DataFrame) -> DataFrame:
    """Compute the laundering rate and its lift over the overall rate by format, cross-currency flag and night flag."""
    segments = ScratchTable(
        payments.groupBy(
            "payment_format",
            is_cross_currency().alias("is_cross_currency"),
            is_night().alias("is_night"),
        ).agg(
            F.count("*").alias("payment_count"),
            F.count_if(is_laundering()).alias("laundering_count"),
        ),
        overall_rate=F.try_divide(F.sum("laundering_count"), F.sum("payment_count")),
    )
    rate = F.col("laundering_count") / F.col("payment_count")
    overall_rate = F.lit(segments.measures["overall_rate"]).cast("double")
    return segments.rows.withColumns(
        {"laundering_rate": rate, "lift": F.try_divide(rate, overall_rate)}
    )


def aggregate_country_corridors(payments: DataFrame, banks: DataFrame) -> DataFrame:
    """Aggregate payment and laundering volume by country pair and currency. Unknown banks have a null country.

    Payments are pre-aggregated by bank pair so that high-volume banks do not skew the joins.
    """
    flows = payments.groupBy("from_bank", "to_bank", "payment_currency").agg(
        F.count("*").alias("payment_count"),
        F.sum("amount_paid").alias("total_paid"),
        F.count_if(is_laundering()).alias("laundering_count"),
        F.sum(F.when(is_laundering(), F.col("amount_paid")).otherwise(0.0)).alias(
            "laundering_paid"
        ),
    )
    for side in ("from", "to"):
        countries = banks.select(
            F.col("bank").alias(f"{side}_bank"),
            F.col("country").alias(f"{side}_country"),
        )
        flows = flows.join(countries, f"{side}_bank", "left")
    volume_columns = (
        "payment_count",
        "total_paid",
        "laundering_count",
        "laundering_paid",
    )
    corridors = flows.groupBy("from_country", "to_country", "payment_currency")
    return corridors.agg(*(F.sum(name).alias(name) for name in volume_columns))


def _filter_binary_labels(payments: DataFrame) -> DataFrame:
    return payments.filter(F.col("is_laundering").isin(0, 1))
