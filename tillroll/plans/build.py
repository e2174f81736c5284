"""Build the full warehouse from scratch or resume an interrupted build."""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.concurrency import run_concurrently
from tillroll.functions.money import DOLLAR_TOTAL, dollar_sum
from tillroll.models.catalog import CONTROL_AMOUNTS, MARTS, BUILD_STAGES, Mart
from tillroll.models.staging import STAGING_VIEWS, Staging, StagingRules
from tillroll.operators.frames import union_with_label
from tillroll.plans.publication import Publication
from tillroll.quality.declared import REPORT_TABLE, WAREHOUSE_CHECKS
from tillroll.quality.suite import Check, ExpressionIsTrue, row_results, run_checks
from tillroll.sources.raw import resolve_source
from tillroll.storage.files import Journal
from tillroll.storage.tables import StoredTable, Warehouse

log = logging.getLogger(__name__)

# Takes a model name and returns the aggregate expression for a metric on that model.
MetricBuilder = Callable[[str], Column]


class BuildRun:
    """A single attempt to build the marts. Creating it publishes the staging views.

    Runs are numbered per warehouse, and each mart is committed with the number of the run that
    wrote it. With `resume`, a run continues the latest build and reuses the marts that build has
    completed, but not those from older builds or a different source. If the warehouse has a
    `Publication`, the views and each completed mart are also registered in the catalog, and the
    marts are built from the published copies of the raw tables.
    """

    def __init__(self, staging: Staging, warehouse: Warehouse, resume: bool = False):
        self.warehouse = warehouse
        self.models = {view: staging.publish(view) for view in STAGING_VIEWS}

        journal = _run_journal(warehouse)
        last_run = journal.latest()
        source = resolve_source(staging.spark, staging.source)
        inputs = {"source": source, "rules": asdict(staging.rules)}
        self.number = last_run["run"] + 1 if last_run else 1
        should_resume = resume and last_run and last_run["inputs"] == inputs
        self._first_run = last_run["first_run"] if should_resume else self.number
        entry = {"run": self.number, "first_run": self._first_run, "inputs": inputs}
        journal.record(self.number, entry)
        log.info(
            "run %d of the build that began with run %d", self.number, self._first_run
        )

        self._publication = Publication.of(warehouse)
        if self._publication:
            self._publication.show_staging(staging)
            published_staging = Staging(
                staging.spark, self._publication.source, staging.rules
            )
            self.models = {
                view: published_staging.model(view) for view in STAGING_VIEWS
            }

    def complete(self, marts: Iterable[Mart]) -> None:
        """Materialize a stage's marts for later stages, skipping any this build already wrote."""
        run_concurrently(
            self.warehouse.spark, [partial(self._complete, mart) for mart in marts]
        )

    @contextmanager
    def writing(self, name: str) -> Iterator[StoredTable]:
        """Yield a mart's table, then remove any files the block wrote but did not commit."""
        table = self.warehouse.table(name)
        try:
            yield table
        finally:
            table.discard_own_leftovers()

    def _complete(self, mart: Mart) -> None:
        buckets = self._publication.buckets_for(mart) if self._publication else None
        with self.writing(mart.name) as table:
            if table.notes().get("run", 0) < self._first_run:
                table.overwrite(mart.rows(self.models), {"run": self.number}, buckets)
        self.models[mart.name] = table.read()
        if self._publication:
            self._publication.show_mart(mart.name)
            self.models[mart.name] = self._publication.read_mart(mart.name)


def build_marts(
    staging: Staging, warehouse: Warehouse, resume: bool = False
) -> dict[str, DataFrame]:
    """Publish the staging views, materialize the marts and return all models by name."""
    run = BuildRun(staging, warehouse, resume)
    for stage in BUILD_STAGES:
        run.complete(stage)
    return run.models


def build_warehouse(
    staging: Staging,
    warehouse: Warehouse,
    resume: bool = False,
    checks: Sequence[Check] = WAREHOUSE_CHECKS,
    **extra_metrics: MetricBuilder,
) -> DataFrame:
    """Build all models, write the data quality report and return each model's metrics.

    One aggregation per model computes its control totals, expression checks and `extra_metrics`.
    Failed checks do not stop this build; use `tillroll.plans.gate` to block downstream models.
    """
    models = build_marts(staging, warehouse, resume)
    expression_checks = [
        check for check in checks if isinstance(check, ExpressionIsTrue)
    ]
    metrics_query = compute_model_metrics(
        models,
        results=partial(row_results, declared=expression_checks),
        **extra_metrics,
    )
    # Safe to collect: there is only one row per model.
    metrics_df = warehouse.spark.createDataFrame(
        metrics_query.toArrow(), metrics_query.schema
    )
    report_df = metrics_df.select(F.inline("results"))
    if other_checks := [check for check in checks if check not in expression_checks]:
        report_df = run_checks(models, other_checks).unionByName(report_df)
    warehouse.table(REPORT_TABLE).overwrite(report_df)
    return metrics_df.drop("results")


def compute_model_metrics(
    models: Mapping[str, DataFrame], **extra_metrics: MetricBuilder
) -> DataFrame:
    """Return each model's control totals, extra metrics and `kind` (view or table)."""
    kind = F.when(F.col("model").isin(*STAGING_VIEWS), "view").otherwise("table")
    metrics_df = compute_control_totals(models, **extra_metrics)
    return metrics_df.select(
        "model", kind.alias("kind"), "row_count", "control_total", *extra_metrics
    )


def compute_control_totals(
    models: Mapping[str, DataFrame], **extra_metrics: MetricBuilder
) -> DataFrame:
    """Return each model's `row_count`, monetary `control_total` (if any) and extra metrics."""
    metrics_by_model = {}
    for name, df in models.items():
        amount = CONTROL_AMOUNTS.get(name)
        total = dollar_sum(amount) if amount else F.lit(None).cast(DOLLAR_TOTAL)
        metrics_by_model[name] = df.agg(
            F.count("*").alias("row_count"),
            total.alias("control_total"),
            *[
                build_metric(name).alias(column)
                for column, build_metric in extra_metrics.items()
            ],
        )
    return union_with_label(metrics_by_model, "model")


def mart_status(warehouse: Warehouse) -> DataFrame:
    """Return the control totals of each stored mart, with the run that wrote it."""
    tables = {mart.name: warehouse.table(mart.name) for mart in MARTS}
    run_map_args = [
        F.lit(arg)
        for name, table in tables.items()
        for arg in (name, table.notes()["run"])
    ]
    built_in_run = F.create_map(*run_map_args)[F.col("model")].alias("built_in_run")
    metrics_df = compute_control_totals(
        {name: table.read() for name, table in tables.items()}
    )
    return metrics_df.select("model", built_in_run, "row_count", "control_total")


def load_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Load the staging views and stored marts of a warehouse built by any session."""
    staging = load_staging(warehouse)
    tables = {mart.name: warehouse.table(mart.name) for mart in MARTS}
    marts = {name: table.read() for name, table in tables.items() if table.exists()}
    return {view: staging.model(view) for view in STAGING_VIEWS} | marts


def load_staging(warehouse: Warehouse) -> Staging:
    """Return a `Staging` with the source and rules of the warehouse's latest build."""
    last_run = _run_journal(warehouse).latest()
    if last_run is None:
        raise FileNotFoundError(f"no warehouse has been built at {warehouse.location}")
    inputs = last_run["inputs"]
    return Staging(warehouse.spark, inputs["source"], StagingRules(**inputs["rules"]))


def _run_journal(warehouse: Warehouse) -> Journal:
    return Journal(warehouse.spark, f"{warehouse.location}/runs")
