"""Mean imputation. Unlike MLlib's `Imputer`, it handles all-null columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions.numbers import finite_or_null, zero_if_null
from paysift.operators.distributed.lookups import Lookup
from paysift.operators.features.profiles import receiver_profiles
from paysift.operators.features.table import RECEIVER_KEY, with_row_features
from paysift.sources.scratch import materialize

# Features that can be null for a valid payment.
OPTIONAL_FEATURES = (
    "amount_received",
    "amount_ratio",
    "is_cross_currency",
    "is_night",
    "to_tx_avg_amt",
)


def column_means(columns: Sequence[str]) -> list[Column]:
    """Return aggregates for the mean of each column's finite values (0 if none), aliased to the column name."""
    return [
        zero_if_null(F.avg(finite_or_null(F.col(name).cast("double")))).alias(name)
        for name in columns
    ]


def fill_missing(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Cast the given columns to double, fill their nulls, and count the filled values per row in `filled_count`."""
    filled_cols = {
        name: F.coalesce(F.col(name).cast("double"), F.lit(value))
        for name, value in fill_values.items()
    }
    filled_count = sum(F.col(name).isNull().cast("int") for name in fill_values)
    return df.withColumns({**filled_cols, "filled_count": filled_count})


def imputed_features(payments: DataFrame) -> DataFrame:
    """Return each payment's OPTIONAL_FEATURES, imputed with their means over `payments`, and `filled_count`."""
    receiver_lookup = Lookup.store(
        receiver_profiles(payments).drop("to_unique_sources"), **RECEIVER_KEY
    )
    enriched_df = receiver_lookup.attach_to(
        with_row_features(payments), spread_by="tx_id"
    )
    features_df = materialize(enriched_df.select("tx_id", *OPTIONAL_FEATURES))
    return fill_missing(
        features_df, features_df.agg(*column_means(OPTIONAL_FEATURES)).first().asDict()
    )
