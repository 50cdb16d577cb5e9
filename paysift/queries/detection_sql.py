"""Reference SQL for the detection pipeline without the model stage."""

from paysift.queries.inputs_sql import FLAGS_CTE, PARSED_LINES_CTE, build_edges_cte
from paysift.queries.loading_sql import DELIVERY_TOTALS_CTE

SUMMARY_WITHOUT_MODELS = f"""
WITH RECURSIVE {PARSED_LINES_CTE}, {DELIVERY_TOTALS_CTE}, {build_edges_cte("delivered")}, {FLAGS_CTE}
SELECT totals.*, 'N/A' AS best_model, graph_counts.* FROM totals POSITIONAL JOIN graph_counts"""
