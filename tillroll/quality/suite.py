"""Declare data quality checks on named models, and count or list their failures."""

import re
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillroll.functions.columns import coalesce_zero
from tillroll.operators import key_filter
from tillroll.operators.frames import union_all
from tillroll.operators.skew import fits_broadcast
from tillroll.quality import checks
from tillroll.session import with_settings
from tillroll.storage.scratch import materialize
from tillroll.storage.tables import COMPRESSION

Models = Mapping[str, DataFrame]
# A (model name, column name) pair.
ModelColumn = tuple[str, str]

_RESULTS_SCHEMA = (
    "array<struct<model: string, check_name: string, target: string, failures: bigint>>"
)
# Aggregating hashes needs many times their shuffle size in memory, so default partitions spill.
_SMALL_PARTITION_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}


@dataclass(frozen=True)
class Check(ABC):
    """An assertion about a model's `target` column."""

    name: ClassVar[str]
    model: str
    target: str

    @property
    def column(self) -> ModelColumn:
        """The column being checked."""
        return self.model, self.target

    def columns(self) -> list[ModelColumn]:
        """Return the checked column and any columns it is compared with."""
        return [self.column]

    def models(self) -> set[str]:
        """Return the names of the models that the check reads."""
        return {model for model, _ in self.columns()}

    def may_read(self, column: ModelColumn) -> bool:
        """Return whether the failure count can depend on `column`."""
        return column in self.columns()

    @abstractmethod
    def violations(self, models: Models) -> DataFrame:
        """Return one row per failure."""


class RowCheck(Check):
    """A check evaluated independently per row, so all row checks on a model share one scan."""

    @abstractmethod
    def is_broken(self) -> Column:
        """Return a predicate that is true for failing rows."""

    def violations(self, models: Models) -> DataFrame:
        return models[self.model].filter(self.is_broken())


class KeyCountCheck(Check):
    """A check that can also be evaluated from per-key row counts."""

    @abstractmethod
    def failures(
        self, value: Column, row_counts: Mapping[ModelColumn, Column]
    ) -> Column:
        """Return an aggregate that counts failures from each value's row counts in `columns`."""


@dataclass(frozen=True)
class NotNull(RowCheck, KeyCountCheck):
    """Check that a column has no nulls. Each row with a null is one failure."""

    name = "not_null"

    def is_broken(self) -> Column:
        return F.isnull(self.target)

    def failures(
        self, value: Column, row_counts: Mapping[ModelColumn, Column]
    ) -> Column:
        return F.sum(F.when(value.isNull(), row_counts[self.column]))


@dataclass(frozen=True)
class Unique(KeyCountCheck):
    """Check that non-null values are unique. Each duplicated value is one failure."""

    name = "unique"

    def violations(self, models: Models) -> DataFrame:
        return checks.find_duplicate_values(models[self.model], self.target)

    def failures(
        self, value: Column, row_counts: Mapping[ModelColumn, Column]
    ) -> Column:
        return F.count_if(value.isNotNull() & (row_counts[self.column] > 1))


@dataclass(frozen=True)
class References(KeyCountCheck):
    """Check referential integrity against a column of `parent`, by default of the same name.

    Each orphan row is one failure.
    """

    name = "relationships"
    parent: str
    field: str | None = None

    def columns(self) -> list[ModelColumn]:
        return [self.column, (self.parent, self.field or self.target)]

    def violations(self, models: Models) -> DataFrame:
        child = models[self.model]
        parent = models[self.parent]
        return checks.orphan_rows(child, self.target, parent, self.field or self.target)

    def failures(
        self, value: Column, row_counts: Mapping[ModelColumn, Column]
    ) -> Column:
        child_count, parent_count = (row_counts[column] for column in self.columns())
        return F.sum(F.when(value.isNotNull() & (parent_count == 0), child_count))


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Check that all values are in `allowed`. Each distinct unexpected value is one failure."""

    name = "accepted_values"
    allowed: tuple[str, ...]

    def violations(self, models: Models) -> DataFrame:
        return checks.find_unexpected_values(
            models[self.model], self.target, self.allowed
        )


@dataclass(frozen=True)
class ExpressionIsTrue(RowCheck):
    """Check that a SQL condition is never false. Rows where it is null pass."""

    name = "expression"
    condition: str

    def may_read(self, column: ModelColumn) -> bool:
        model, name = column
        return model == self.model and name.lower() in re.findall(
            r"\w+", self.condition.lower()
        )

    def is_broken(self) -> Column:
        return ~F.expr(self.condition)


def run_checks(models: Models, declared: Sequence[Check]) -> DataFrame:
    """Count the `failures` of every check in a single query.

    Uniqueness and referential checks need a shuffle, so checks on the same key share one: its
    values are counted once across all models with that key. This avoids joins that a hot key
    could skew. Row-level checks run as one aggregation per model.
    """
    key_columns = {
        check.column for check in declared if isinstance(check, Unique | References)
    }
    by_key = defaultdict(list)
    by_model = defaultdict(list)
    reports = []
    for check in declared:
        if isinstance(check, KeyCountCheck) and check.column in key_columns:
            by_key[
                check.target, models[check.model].schema[check.target].dataType
            ].append(check)
        elif isinstance(check, RowCheck):
            by_model[check.model].append((check, F.count_if(check.is_broken())))
        else:
            reports.append(
                _aggregate_check_results(
                    check.violations(models), [(check, F.count("*"))]
                )
            )
    reports += [
        _aggregate_check_results(models[model], counts)
        for model, counts in by_model.items()
    ]
    return union_all(
        [*reports, *(_run_key_checks(models, group) for group in by_key.values())]
    )


def row_results(model: str, declared: Sequence[RowCheck]) -> Column:
    """Return an aggregate that yields an array of `run_checks` results for checks on `model`."""
    model_checks = [check for check in declared if check.model == model]
    return _build_results_array(
        [(check, F.count_if(check.is_broken())) for check in model_checks]
    ).cast(_RESULTS_SCHEMA)


def list_failures(models: Models, declared: Sequence[Check]) -> DataFrame:
    """Return one row per check failure, with the failing row or value as JSON."""
    failure_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias(
        "failure"
    )
    large_checks = [check for check in declared if _needs_hash_prefilter(models, check)]
    prefiltered = (
        _find_prefiltered_violations(models, large_checks) if large_checks else {}
    )
    by_model, failure_dfs = defaultdict(list), []
    for check in declared:
        if isinstance(check, RowCheck):
            by_model[check.model].append(
                F.when(check.is_broken(), F.struct(*_build_label_columns(check)))
            )
        else:
            violations = (
                prefiltered[check]
                if check in large_checks
                else check.violations(models)
            )
            failure_dfs.append(
                violations.select(*_build_label_columns(check), failure_json)
            )
    for model, failure_labels in by_model.items():
        failing_rows = models[model].filter(F.coalesce(*failure_labels).isNotNull())
        labelled = failing_rows.select(
            F.array_compact(F.array(*failure_labels)).alias("labels"), failure_json
        )
        failure_dfs.append(labelled.select(F.inline("labels"), "failure"))
    return union_all(failure_dfs)


def _needs_hash_prefilter(models: Models, check: Check) -> bool:
    """Return whether a check would shuffle a large model and its columns share one data type.

    The types must match for equal values to have equal hashes.
    """
    if not isinstance(check, Unique | References) or fits_broadcast(
        models[check.model]
    ):
        return False
    return len({_get_data_type(models, column) for column in check.columns()}) == 1


def _find_prefiltered_violations(
    models: Models, declared: Sequence[KeyCountCheck]
) -> dict[Check, DataFrame]:
    """Find key check violations, shuffling full rows only for candidate keys.

    The filter keeps all or none of a key's rows in every model, so check results are unchanged.
    """
    with with_settings(models[declared[0].model].sparkSession, _SMALL_PARTITION_CONF):
        candidate_filter = materialize(
            key_filter.build(_find_candidate_hashes(models, declared))
        )
    columns = sorted({column for check in declared for column in check.columns()})
    flags = {column: f"_suspect_{index}" for index, column in enumerate(columns)}
    filtered_models = {}
    for model in sorted({model for model, _ in columns}):
        df, is_candidate = models[model], F.lit(False)
        for (column_model, name), flag in flags.items():
            if column_model == model:
                df = key_filter.with_membership_flag(df, name, candidate_filter, flag)
                is_candidate |= F.col(flag)
        filtered_models[model] = materialize(df.filter(is_candidate), COMPRESSION)

    def find_violations(check: KeyCountCheck) -> DataFrame:
        violations = check.violations(filtered_models)
        if isinstance(check, References):
            # Drop false orphans: rows kept for another column whose parent was filtered out.
            return violations.filter(flags[check.column]).drop(*flags.values())
        return violations

    return {check: find_violations(check) for check in declared}


def _find_candidate_hashes(
    models: Models, declared: Sequence[KeyCountCheck]
) -> DataFrame:
    """Return the hashes of all values that fail a key check, possibly with false positives.

    Duplicates can be detected from hashes, which are cheaper to shuffle. Referential checks need
    the actual values, since a hash collision with a parent key could mask an orphan.
    """
    unique_columns = {check.column for check in declared if isinstance(check, Unique)}
    by_key, candidates = defaultdict(list), []
    for check in declared:
        if isinstance(check, References):
            by_key[check.target, _get_data_type(models, check.column)].append(check)
    for group in by_key.values():
        counts_df, row_counts = _count_rows_by_key(models, group)
        failure_conditions = [
            row_counts[column] > 1 for column in row_counts if column in unique_columns
        ]
        for child, parent in (check.columns() for check in group):
            failure_conditions.append(
                (row_counts[child] > 0) & (row_counts[parent] == 0)
            )
        candidates.append(
            counts_df.filter(reduce(or_, failure_conditions)).select(
                key_filter.key_hash("value")
            )
        )
        unique_columns -= row_counts.keys()
    for model, name in sorted(unique_columns):
        hashes = (
            models[model]
            .filter(F.col(name).isNotNull())
            .select(key_filter.key_hash(name))
        )
        candidates.append(
            checks.find_duplicate_values(hashes, "key_hash").selectExpr(
                "value AS key_hash"
            )
        )
    return union_all(candidates)


def _get_data_type(models: Models, column: ModelColumn) -> DataType:
    model, name = column
    return models[model].select(name).schema[0].dataType


def _run_key_checks(models: Models, declared: Sequence[KeyCountCheck]) -> DataFrame:
    counts_df, row_counts = _count_rows_by_key(models, declared)
    return _aggregate_check_results(
        counts_df,
        [(check, check.failures(F.col("value"), row_counts)) for check in declared],
    )


def _count_rows_by_key(
    models: Models, declared: Sequence[KeyCountCheck]
) -> tuple[DataFrame, dict[ModelColumn, Column]]:
    """Return row counts per distinct `value`, and the count column for each checked column."""
    columns = sorted({column for check in declared for column in check.columns()})
    values = union_all(
        models[model].select(F.col(name).alias("value"), F.lit(origin).alias("origin"))
        for origin, (model, name) in enumerate(columns)
    )
    counts_df = values.groupBy("value").agg(
        *[
            F.count_if(F.col("origin") == n).alias(f"rows_{n}")
            for n in range(len(columns))
        ]
    )
    return counts_df, {column: F.col(f"rows_{n}") for n, column in enumerate(columns)}


def _aggregate_check_results(
    df: DataFrame, counts: Sequence[tuple[Check, Column]]
) -> DataFrame:
    """Compute all failure counts in a single aggregation of `df` and return one row per check."""
    return df.agg(_build_results_array(counts).alias("results")).select(
        F.inline("results")
    )


def _build_results_array(counts: Sequence[tuple[Check, Column]]) -> Column:
    results = [
        F.struct(*_build_label_columns(check), coalesce_zero(n).alias("failures"))
        for check, n in counts
    ]
    return F.array(*results)


def _build_label_columns(check: Check) -> list[Column]:
    labels = {"model": check.model, "check_name": check.name, "target": check.target}
    return [F.lit(value).alias(name) for name, value in labels.items()]
