"""Build the warehouse with a data quality gate that skips models downstream of a failed model."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.models.catalog import BUILD_STAGES
from tillroll.models.staging import STAGING_VIEWS, Staging
from tillroll.operators.frames import create_small_dataframe, union_with_label
from tillroll.plans.build import BuildRun
from tillroll.quality.declared import WAREHOUSE_CHECKS
from tillroll.quality.suite import Check, References, run_checks
from tillroll.storage.tables import Warehouse

log = logging.getLogger(__name__)

PASSED = "passed"
WARNED = "warned"
FAILED = "failed"
SKIPPED = "skipped"

FAILURE_LIMIT = 0.05

# The order items mart is checked before the orders mart exists, so its order ids are validated
# against the staged orders, which contain the same ids.
GATE_CHECKS = tuple(
    (
        replace(check, parent="stg_orders")
        if isinstance(check, References) and check.parent == "orders"
        else check
    )
    for check in WAREHOUSE_CHECKS
)


class ModelResult(NamedTuple):
    """A model's check status and counts. The counts are None for a skipped model."""

    status: str
    row_count: int | None = None
    worst_failures: int | None = None


@dataclass(frozen=True)
class GatedBuildResult:
    """The per-model results of a gated build."""

    outcomes: Mapping[str, ModelResult]

    @property
    def failed(self) -> bool:
        """Whether any model failed its checks."""
        return any(outcome.status == FAILED for outcome in self.outcomes.values())

    def report(self, spark: SparkSession) -> DataFrame:
        """Return the outcomes as a DataFrame with one row per model."""
        rows = [(model, *outcome) for model, outcome in self.outcomes.items()]
        schema = "model string, status string, row_count bigint, worst_failures bigint"
        return create_small_dataframe(spark, rows, schema)


def build_gated(
    staging: Staging,
    warehouse: Warehouse,
    failure_limit: float = FAILURE_LIMIT,
    checks: Sequence[Check] = GATE_CHECKS,
) -> GatedBuildResult:
    """Build and check the models stage by stage, leaving the tables of skipped marts unchanged.

    A model fails if any of its checks has more failures than `failure_limit` times its row count.
    """
    run = BuildRun(staging, warehouse)
    outcomes = _check_models(STAGING_VIEWS, run.models, checks, failure_limit)
    for stage in BUILD_STAGES:
        usable_models = {
            name
            for name, outcome in outcomes.items()
            if outcome.status in (PASSED, WARNED)
        }
        outcomes |= {mart.name: ModelResult(SKIPPED) for mart in stage}
        if ready_marts := [
            mart for mart in stage if usable_models.issuperset(mart.reads)
        ]:
            run.complete(ready_marts)
            outcomes |= _check_models(
                [mart.name for mart in ready_marts], run.models, checks, failure_limit
            )
    return GatedBuildResult(outcomes)


def _check_models(
    names: Sequence[str],
    models: Mapping[str, DataFrame],
    checks: Iterable[Check],
    failure_limit: float,
) -> dict[str, ModelResult]:
    """Count rows and run checks for the named models in one query that returns a row per model."""
    count_exprs = [F.count("*").alias("row_count"), F.lit(0).alias("failures")]
    metrics_df = union_with_label(
        {name: models[name].agg(*count_exprs) for name in names}, "model"
    )
    if applicable_checks := [check for check in checks if check.model in names]:
        metrics_df = metrics_df.unionByName(
            run_checks(models, applicable_checks), allowMissingColumns=True
        )
    max_counts_df = metrics_df.groupBy("model").max("row_count", "failures")
    counts = {
        model: (row_count, failures)
        for model, row_count, failures in max_counts_df.collect()
    }
    outcomes = {
        name: ModelResult(
            _determine_status(*counts[name], failure_limit), *counts[name]
        )
        for name in names
    }
    for name, (status, row_count, failures) in outcomes.items():
        if failures:
            log.warning(
                "%s %s: a check has %d failures in %d rows",
                name,
                status,
                failures,
                row_count,
            )
    return outcomes


def _determine_status(row_count: int, failures: int, failure_limit: float) -> str:
    # Use exact arithmetic: as a float, a limit of 29% would allow only 28 failures in 100 rows.
    if failures > Fraction(str(failure_limit)) * row_count:
        return FAILED
    return WARNED if failures else PASSED
