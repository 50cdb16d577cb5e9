"""Group labelled laundering payments into schemes by account and time, and classify each scheme by typology."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.clock import block_start, span_micros, to_micros
from paysift.functions.numbers import zero_if_null
from paysift.operators.distributed.joins import salted_join
from paysift.operators.distributed.lookups import Lookup
from paysift.operators.flows.cases import (
    filter_laundering_payments,
    with_connected_components,
)
from paysift.operators.flows.shapes import HUB_DEGREE, classify_group_shapes
from paysift.operators.graph.edges import (
    compute_degrees,
    explode_edge_endpoints,
    join_endpoints,
    drop_self_loops,
)
from paysift.schema import FAN_OUT, NO_PATTERN
from paysift.sources.scratch import ScratchTable, materialize

# Session timeout: a longer gap between an account's laundering payments starts a new scheme.
MAX_SCHEME_GAP = timedelta(hours=48)

_PAYMENT_COLUMNS = (
    "tx_id",
    "tx_ts",
    "from_account",
    "to_account",
    "amount_paid",
    "payment_currency",
)
_SCHEME_COLUMNS = (
    "scheme_id",
    "typology",
    "is_match",
    "scheme_payments",
    "scheme_accounts",
    "first_ts",
    "last_ts",
)


def assign_laundering_schemes(
    payments: DataFrame, max_gap: timedelta = MAX_SCHEME_GAP
) -> DataFrame:
    """Label each laundering payment with its scheme's `scheme_id` (minimum tx_id), size, time range and `typology`.

    Accounts get reused, so an account links two payments only if it was never inactive for longer than `max_gap`
    between them. A component that still matches no single shape is split at the accounts its shapes share.

    `is_match` is true if the scheme has the shape of its typology. Otherwise, e.g. for a single payment, the
    typology is only the closest of the eight. STACK and RANDOM are always multi-hop chains.
    """
    needs_split = F.expr("NOT is_match AND coalesce(hubs, 0) > 0")
    initial_schemes = _group_into_schemes(
        _sessionize_accounts(filter_laundering_payments(payments), max_gap)
    )
    schemes_table = ScratchTable(initial_schemes, tangled=F.count_if(needs_split))
    schemes = schemes_table.rows
    if schemes_table.measures["tangled"]:
        split_payments = _split_by_hub(
            schemes.filter(needs_split).select(*_PAYMENT_COLUMNS, "src", "dst")
        )
        schemes = schemes.filter(~needs_split).unionByName(
            _group_into_schemes(split_payments)
        )
    return schemes.select("tx_id", "from_account", "to_account", *_SCHEME_COLUMNS)


def summarize_typologies(schemes: DataFrame) -> DataFrame:
    """Return the scheme count, payment count and maximum accounts per scheme for each typology.

    Expects the output of `assign_laundering_schemes`. Unmatched schemes count as OTHER.
    """
    return (
        schemes.filter(F.col("tx_id") == F.col("scheme_id"))
        .groupBy(
            F.when(F.col("is_match"), F.col("typology"))
            .otherwise(NO_PATTERN)
            .alias("typology")
        )
        .agg(
            F.count("*").alias("scheme_count"),
            F.sum("scheme_payments").alias("payment_count"),
            F.max("scheme_accounts").alias("max_scheme_accounts"),
        )
    )


def _group_into_schemes(payments: DataFrame) -> DataFrame:
    """Treat each connected component as a scheme and add its attributes to its payments."""
    component_payments = with_connected_components(materialize(payments))
    component_stats = component_payments.groupBy("group").agg(
        F.min("tx_id").alias("scheme_id"),
        F.count("*").alias("scheme_payments"),
        F.min("tx_ts").alias("first_ts"),
        F.max("tx_ts").alias("last_ts"),
    )
    schemes = component_stats.join(
        classify_group_shapes(component_payments), "group", "left"
    ).select(
        *component_stats.columns,
        F.coalesce("shape", "nearest", F.lit(FAN_OUT)).alias("typology"),
        F.col("shape").isNotNull().alias("is_match"),
        F.coalesce("nodes", F.lit(1)).alias("scheme_accounts"),
        "hubs",
    )
    return Lookup.store(schemes, "group", "scheme_payments").attach_to(
        component_payments, spread_by="tx_id"
    )


def _split_by_hub(payments: DataFrame) -> DataFrame:
    """Re-key `src` and `dst` so that each hub's payments, and those with no hub, form disjoint subgraphs.

    A payment is assigned to the larger of its sender's fan-out and its receiver's fan-in. Hubs that share several
    accounts, such as the source and sink of a scatter-gather, stay in the same subgraph.
    """
    degrees = materialize(
        compute_degrees(drop_self_loops(payments).select("src", "dst").distinct())
    )
    out_degree = zero_if_null("src_out_degree")
    in_degree = zero_if_null("dst_in_degree")
    higher_degree_endpoint = F.when(out_degree >= in_degree, F.col("src")).otherwise(
        F.col("dst")
    )
    hub = F.when(
        F.greatest(out_degree, in_degree) >= HUB_DEGREE, higher_degree_endpoint
    ).alias("hub")
    payments_with_hub = materialize(
        join_endpoints(payments, degrees, "left").select(*payments.columns, hub)
    )

    hub_accounts = materialize(
        explode_edge_endpoints(payments_with_hub)
        .select("account", "hub")
        .dropna()
        .distinct()
    )
    min_hubs = hub_accounts.groupBy("account").agg(F.min("hub").alias("partner"))
    overlap_counts = (
        salted_join(hub_accounts, min_hubs, ["account"])
        .groupBy("hub", "partner")
        .count()
    )
    canonical_hubs = (
        overlap_counts.filter("count >= 2")
        .groupBy("hub")
        .agg(F.min("partner").alias("partner"))
    )
    rekeyed_endpoints = {
        endpoint_col: F.to_json(F.array(F.coalesce("partner", "hub"), endpoint_col))
        for endpoint_col in ("src", "dst")
    }
    return (
        salted_join(payments_with_hub, canonical_hubs, ["hub"], "left")
        .withColumns(rekeyed_endpoints)
        .select(*payments.columns)
    )


def _sessionize_accounts(payments: DataFrame, max_gap: timedelta) -> DataFrame:
    """Replace `src` and `dst` with account session IDs. A gap longer than `max_gap` starts a new session.

    Time blocks are `max_gap` long and cannot contain such a gap, so only their first and last timestamps are compared.
    A payment with a null timestamp is assigned to its accounts' first sessions.
    """
    event_time = to_micros(F.col("tx_ts"))
    bucketed = payments.withColumns(
        {"at": event_time, "block": block_start(event_time, max_gap)}
    )
    account_window = Window.partitionBy("account").orderBy("block")
    is_new_session = F.col("first_at") - F.lag("last_at").over(
        account_window
    ) > span_micros(max_gap)
    sessions = materialize(
        explode_edge_endpoints(bucketed)
        .groupBy("account", "block")
        .agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"))
        .withColumn(
            "pauses",
            zero_if_null(F.sum(is_new_session.cast("int")).over(account_window)),
        )
        .select(
            "account",
            "block",
            F.concat_ws(":", F.col("pauses").cast("string"), "account").alias(
                "episode"
            ),
        )
    )
    renamed = sessionized = bucketed.withColumnsRenamed(
        {"src": "from_account", "dst": "to_account"}
    )
    for account_col, endpoint_col in (("from_account", "src"), ("to_account", "dst")):
        sessionized = salted_join(
            sessionized,
            sessions.toDF(account_col, "block", endpoint_col),
            [account_col, "block"],
            counted=renamed,
        )
    return sessionized.select(*_PAYMENT_COLUMNS, "src", "dst")
