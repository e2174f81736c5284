"""Tests for the column expression helpers."""

from datetime import date, datetime
from decimal import Decimal
from hashlib import md5

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.shops import DST_GAP_TIMESTAMP
from tillroll.functions import dates, labels
from tillroll.functions.keys import surrogate_key
from tillroll.functions.money import cents_sum, cents_to_dollars, ratio
from tillroll.functions.text import normalize_name
from tillroll.operators.frames import create_small_dataframe


@pytest.fixture
def evaluate(spark):
    return lambda *columns: tuple(spark.range(1).select(*columns).first())


def test_cents_to_dollars_is_exact(evaluate):
    amounts = [
        F.lit(cents).cast("bigint") for cents in (7, -199, None, 2**53 + 1, 10**16 - 1)
    ]
    assert evaluate(*map(cents_to_dollars, amounts)) == (
        Decimal("0.07"),
        Decimal("-1.99"),
        None,
        Decimal("90071992547409.93"),
        Decimal("99999999999999.99"),
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("cents", [10**16, -(2**63)])
def test_cents_to_dollars_raises_on_overflow(spark, configure, ansi, cents):
    configure({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(SparkRuntimeException, match="too large"):
        spark.range(cents, cents + 1).select(cents_to_dollars("id")).collect()


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "amounts",
    [[7, -199, None], [2**63 - 1] * 3 + [-1_999_999_999], [-(2**63)] * 2, [None]],
)
def test_cents_sum_is_exact_beyond_64_bits(spark, configure, ansi, amounts):
    configure({"spark.sql.ansi.enabled": ansi})
    df = create_small_dataframe(spark, [(cents,) for cents in amounts], "cents bigint")
    non_null_dollars = [Decimal(cents) / 100 for cents in amounts if cents is not None]
    assert df.agg(cents_sum("cents")).first()[0] == (
        sum(non_null_dollars) if non_null_dollars else None
    )


def test_ratio_is_null_for_zero_denominator(evaluate):
    assert evaluate(ratio(F.lit(1), F.lit(0)), ratio(F.lit(1), F.lit(3))) == (
        None,
        1 / 3,
    )


def test_surrogate_key_distinguishes_null_from_empty_string(evaluate):
    keys = [
        surrogate_key(F.lit(part), F.lit("é"), null_marker="?")
        for part in ("a", "", None)
    ]
    hash_inputs = ("a-é", "-é", "?-é")
    assert evaluate(*keys) == tuple(
        md5(text.encode()).hexdigest() for text in hash_inputs
    )


@pytest.mark.usefixtures("far_time_zone")
def test_calendar_buckets_ignore_session_time_zone(evaluate):
    timestamp = dates.timestamp_ntz_literal(DST_GAP_TIMESTAMP)
    bucket_fns = (
        dates.hour_of,
        dates.day_of,
        dates.week_of,
        dates.month_of,
        dates.iso_weekday,
    )
    assert evaluate(*(bucket_fn(timestamp) for bucket_fn in bucket_fns)) == (
        datetime(2024, 3, 10, 2),
        date(2024, 3, 10),
        date(2024, 3, 4),
        date(2024, 3, 1),
        7,
    )


@pytest.mark.usefixtures("far_time_zone")
def test_seconds_between_truncates_toward_zero_and_ignores_dst(evaluate):
    start = dates.timestamp_ntz_literal(datetime(2024, 3, 10, 1, 0, 0, 400_000))
    end = dates.timestamp_ntz_literal(datetime(2024, 3, 10, 4))
    durations = dates.seconds_between(start, end), dates.seconds_between(end, start)
    assert evaluate(*durations) == (10_799, -10_799)


def test_labels_are_never_null(evaluate):
    counts = [F.lit(count).cast("bigint") for count in (None, 1, 2)]
    assert evaluate(*map(labels.customer_type, counts)) == ("new", "new", "returning")
    flags = [
        labels.is_category(F.lit(category), "soup")
        for category in ("soup", "Soup", None)
    ]
    assert evaluate(*flags) == (True, False, False)


def test_normalize_name_changes_only_ascii_characters(evaluate):
    name = F.lit(" ÉLA \t\r\n Vox\N{NO-BREAK SPACE} ")
    assert evaluate(normalize_name(name)) == ("Éla vox\N{NO-BREAK SPACE}",)
