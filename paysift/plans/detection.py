"""End-to-end detection pipeline: load, classify, analyse the graph, then write dashboard data and a JSON summary."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.concurrency import run_concurrently
from paysift.functions.rows import create_literal_df
from paysift.operators.graph.flags import GRAPH_COUNTS, classify_pattern_severity
from paysift.operators.models.classifiers import Estimator, standard_estimators
from paysift.operators.models.metrics import NO_MODEL
from paysift.operators.reports import (
    compute_amount_histogram,
    compute_class_distribution,
    compute_payment_totals,
)
from paysift.plans.loading import load_delivery
from paysift.plans.stages import (
    STANDARD_PATTERNS,
    PatternRules,
    run_graph_stage,
    run_model_stage,
)
from paysift.sources.files import Location
from paysift.sources.scratch import scratch_scope
from paysift.sources.tables import publish, get_published_versions

SUMMARY_FILE = "summary.json"
MANIFEST_FILE = "manifest.json"
HEADLINE_METRICS = ("auc", "f1", "precision", "recall")

# Per-model metrics included in the summary file.
_MODEL_METRICS = ("auc", "f1", "accuracy", "precision", "recall", "tp", "fp", "fn")


@dataclass(frozen=True)
class RunSummary:
    """Contents of the summary file. Results are empty for skipped stages."""

    generated_at: str
    dataset: str
    total_transactions: int
    laundering_transactions: int
    laundering_pct: float | None
    ml_results: dict[str, dict[str, float | None]]
    graph_results: dict[str, int]

    @property
    def best_model(self) -> str:
        """Name of the model with the highest AUC (the first on a tie), or NO_MODEL if none has an AUC."""
        aucs = {
            name: metrics["auc"]
            for name, metrics in self.ml_results.items()
            if metrics["auc"] is not None
        }
        return max(aucs, key=aucs.get, default=NO_MODEL)

    def as_row(self, spark: SparkSession) -> DataFrame:
        """Flatten the totals, the best model with its headline metrics, and the graph counts into one row."""
        best_metrics = self.ml_results.get(self.best_model, {})
        row = {
            "total_transactions": F.lit(self.total_transactions).cast("long"),
            "laundering_transactions": F.lit(self.laundering_transactions).cast("long"),
            "laundering_pct": F.lit(self.laundering_pct).cast("double"),
            "best_model": self.best_model,
            **{
                name: F.lit(best_metrics.get(name)).cast("double")
                for name in HEADLINE_METRICS
            },
            **{
                name: F.lit(self.graph_results.get(name)).cast("long")
                for name in GRAPH_COUNTS
            },
        }
        return create_literal_df(spark, row)


@scratch_scope()
def run_detection(
    lines: DataFrame,
    accounts: DataFrame,
    output_dir: str,
    *,
    dataset: str,
    skip_ml: bool = False,
    skip_graph: bool = False,
    estimators: Mapping[str, Estimator] | None = None,
    rules: PatternRules = STANDARD_PATTERNS,
    max_fit_rows: int | None = None,
) -> RunSummary:
    """Run all stages on raw payment lines. The model and graph stages are independent and run concurrently.

    Stage tables are written to `output_dir`, and dashboard panel data to `output_dir/dashboard`.
    The manifest, which lists only this run's table versions, and the summary are written last. Each file
    is replaced atomically, so it always describes a completed run.
    The accounts table is stored for investigators and does not affect any metric.
    """
    spark = lines.sparkSession
    output_location = Location(lines.sparkSession, output_dir)
    previous_versions = _get_table_versions(output_location)
    payments = load_delivery(lines, output_dir).payments

    def publish_panel(df: DataFrame, name: str) -> DataFrame:
        return publish(df, f"{output_dir}/dashboard/{name}")

    def summarize_input() -> dict:
        publish(accounts, f"{output_dir}/accounts")
        publish_panel(compute_class_distribution(payments), "class_counts")
        return compute_payment_totals(payments).first().asDict()

    def train_and_evaluate() -> dict:
        candidates = estimators or standard_estimators()
        metrics = publish_panel(
            run_model_stage(payments, output_dir, candidates, max_fit_rows),
            "model_metrics",
        )
        metrics_by_model = {row.model: row for row in metrics.collect()}
        return {
            model: {name: metrics_by_model[model][name] for name in _MODEL_METRICS}
            for model in candidates
        }

    def detect_graph_patterns() -> dict:
        counts = run_graph_stage(payments, output_dir, rules)
        publish_panel(classify_pattern_severity(counts), "pattern_counts")
        return counts.first().asDict()

    stages = {"totals": summarize_input}
    if not skip_ml:
        stages["models"] = train_and_evaluate
    if not skip_graph:
        stages["graph"] = detect_graph_patterns
        stages["amounts"] = lambda: publish_panel(
            compute_amount_histogram(payments), "amount_histogram"
        )
    results = run_concurrently(spark, stages)

    summary = RunSummary(
        generated_at=datetime.now(UTC).isoformat(),
        dataset=dataset,
        **results["totals"],
        ml_results=results.get("models", {}),
        graph_results=results.get("graph", {}),
    )
    new_versions = dict(
        sorted(_get_table_versions(output_location).items() - previous_versions.items())
    )
    manifest = {"generated_at": summary.generated_at, "tables": new_versions}
    for name, content in ((MANIFEST_FILE, manifest), (SUMMARY_FILE, asdict(summary))):
        (output_location / name).write_text(json.dumps(content, indent=2) + "\n")
    return summary


def _get_table_versions(location: Location) -> dict[str, int]:
    panels = {
        f"dashboard/{name}": version
        for name, version in get_published_versions(location / "dashboard").items()
    }
    return get_published_versions(location) | panels
