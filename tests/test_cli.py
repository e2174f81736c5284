"""End-to-end CLI tests, from CSV ingestion to SQL query results."""

import shutil
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.shops import collect_sorted_tuples
from tillroll.cli import main
from tillroll.jobs import JOBS, parse_options
from tillroll.models.staging import StagingRules

# Synthetic CSV input files.
CSV_FILES = {
    "raw_customers.csv": ["ID,NAME", "c1,Ann Example"],
    "raw_items.csv": ["id,order_id,sku", "i1,o1,W-1", "i2,o1,W-1"],
    "raw_orders.csv": [
        "id,customer,ordered_at,store_id,subtotal,tax_paid,order_total",
        "o1,c1,2024-05-17T08:05:00,s1,1800,90,1890",
    ],
    "raw_products.csv": [
        "sku,name,type,price,description",
        'W-1,Wrap,wrap,900,"warm, crisp "',
    ],
}


def test_load_build_query_and_publish(spark, tmp_path):
    input_dir, raw_dir, target, output_dir = (
        tmp_path / name for name in ("inbox", "raw", "target", "answer")
    )
    input_dir.mkdir()
    for name, lines in CSV_FILES.items():
        (input_dir / name).write_text("\n".join(lines))

    assert (
        main(f"load-csv {input_dir} --line-ending lf --target {raw_dir}".split()) == 0
    )
    assert (
        main(f"build --source {raw_dir} --target {target} --food-type wrap".split())
        == 0
    )

    spark.catalog.dropTempView("stg_customers")
    query = (
        "SELECT customer_name, count_food_items FROM orders NATURAL JOIN stg_customers"
    )
    assert (
        main(["sql", query, "--target", str(target), "--output", str(output_dir)]) == 0
    )
    assert collect_sorted_tuples(spark.read.parquet(str(output_dir))) == [
        ("Ann Example", 2)
    ]

    assert main(f"check --target {target}".split()) == 0
    assert main(f"publish diner --target {target}".split()) == 0
    published_df = spark.newSession().sql(
        "FROM diner.customers NATURAL JOIN diner.stg_orders"
    )
    assert collect_sorted_tuples(published_df, "lifetime_spend") == [
        (Decimal("18.90"),)
    ]


def test_build_from_csv_builds_and_validates_marts(spark, tmp_path, warehouse):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, lines in CSV_FILES.items():
        (input_dir / name).write_text("\r\n".join([*lines, "cut short"]))
    command = f"run build_from_csv --source {input_dir} --target {warehouse.location}"
    for output_dir in (tmp_path / "first", tmp_path / "second"):
        assert (
            main(f"{command} --set food_type=wrap --output {output_dir}".split()) == 0
        )
        stats_by_model = {
            row.model: row[1:] for row in spark.read.parquet(str(output_dir)).collect()
        }
        assert len(stats_by_model) == 13
        assert stats_by_model["stg_products"] == (1, 9, 1, 0, 1, 0)
        assert stats_by_model["order_items"] == (2, 18, None, 0, 2, 0)
    assert warehouse.table("quality_report").read().count() == 27


@pytest.mark.parametrize(
    "job",
    [
        "full_build",
        "gated_build",
        "refresh_orders_mart",
        "food_drink_mix",
        "check_accepted_values",
    ],
)
def test_food_and_drink_types_are_configurable(job):
    options = {"food_type": "wrap", "drink_type": "shake"}
    assert parse_options(job, options) == {"rules": StagingRules(**options)}


def test_failed_quality_gate_exits_nonzero_and_check_stores_failures(
    make_shop, warehouse
):
    source = make_shop(raw_orders=[{"id": None}])
    assert (
        main(f"build --gate --source {source} --target {warehouse.location}".split())
        == 1
    )
    assert main(f"check --store-failures --target {warehouse.location}".split()) == 1
    failures_df = warehouse.table("check_failures").read()
    assert collect_sorted_tuples(failures_df, "model", "check_name") == [
        ("stg_orders", "not_null")
    ]


def test_refreshed_warehouse_can_be_checked_and_compacted(make_shop, warehouse, capsys):
    orphan_order = {"id": "o", "customer": "stranger"}
    change = {
        "change_id": 1,
        "op": "insert",
        "changed_at": datetime(2025, 1, 1),
    } | orphan_order
    target_arg = f"--target {warehouse.location}"
    assert (
        main(
            f"build --source {make_shop(raw_order_changes=[change])} {target_arg}".split()
        )
        == 0
    )
    assert main(f"refresh {target_arg}".split()) == 0

    assert main(f"check --store-failures {target_arg}".split()) == 1
    failures_df = warehouse.table("check_failures").read()
    assert collect_sorted_tuples(failures_df, "model", "check_name") == [
        ("orders", "relationships")
    ]

    folders_before = warehouse.table("orders").folders()
    capsys.readouterr()
    assert main(f"compact orders {target_arg}".split()) == 0
    assert capsys.readouterr().out.splitlines() == sorted(folders_before)
    assert collect_sorted_tuples(warehouse.table("orders").read(), "order_id") == [
        ("o",)
    ]


def test_backfill_writes_only_requested_months(make_shop, warehouse):
    source = make_shop(
        raw_orders=[
            {"id": f"o{n}", "ordered_at": datetime(2024, n, 9)} for n in (1, 2, 3)
        ],
        raw_items=[{"order_id": f"o{n}"} for n in (1, 2, 3, 4)],
    )
    path_args = f"--source {source} --target {warehouse.location}"
    assert (
        main(f"backfill {path_args} --first 2024-02-01 --stop 2024-03-01".split()) == 0
    )
    backfilled_df = warehouse.table("order_items_by_month").read()
    assert collect_sorted_tuples(backfilled_df, "order_id", "order_month") == [
        ("o2", date(2024, 2, 1))
    ]


def test_stream_processes_backlog_in_micro_batches(make_shop, warehouse, tmp_path):
    source = make_shop(raw_orders=[{"ordered_at": datetime(2024, 5, 1, 12, 30)}])
    input_dir = tmp_path / "inbox" / "raw_orders"
    input_dir.mkdir(parents=True)
    for name in ("first", "second"):
        shutil.copy(f"{source}/raw_orders.parquet", input_dir / f"{name}.parquet")
    path_args = (
        f"--source {source} --target {warehouse.location} --inbox {input_dir.parent}"
    )
    assert main(f"stream hourly_sales {path_args} --files-per-batch 1".split()) == 0
    table = warehouse.table("hourly_sales")
    assert collect_sorted_tuples(table.read(), "hour_start", "order_count") == [
        (datetime(2024, 5, 1, 12), 2)
    ]
    assert table.notes() == {"batch": 1}


def test_run_accepts_job_options(spark, make_shop, tmp_path):
    source = make_shop(raw_orders=[{"ordered_at": datetime(2030, 1, 1)}])
    output_dir = tmp_path / "out"
    options = f"--source {source} --set as_of=2030-01-01T00:01:30 --output {output_dir}"
    assert main(f"run source_freshness {options}".split()) == 0
    assert collect_sorted_tuples(
        spark.read.parquet(str(output_dir)), "age_seconds"
    ) == [(None,), (90,)]


def test_describe_prints_job_options(capsys):
    main(["describe", "gated_build"])
    assert "--set failure_limit=0.05" in capsys.readouterr().out


def test_run_writes_job_table_to_target(make_shop, warehouse):
    source = make_shop(raw_stores=[{"id": "quay"}])
    assert (
        main(
            f"run mart_locations --source {source} --target {warehouse.location}".split()
        )
        == 0
    )
    assert collect_sorted_tuples(
        warehouse.table("locations").read(), "location_id"
    ) == [("quay",)]


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("run stg_orders --source {0}", "no table raw_orders"),
        ("run stg_orders --source {0} --target {0}", "no option target"),
        (
            "run churn_scores --source {0} --set cutoff=soon",
            "'soon' is not a valid cutoff",
        ),
        ("backfill --source {0} --target {0} --first 2024-01-15", "its first day"),
        ("load-csv {0}/nowhere --target {0}", "no folder"),
        ("check --target {0}", "no warehouse has been built"),
    ],
)
def test_usage_error_prints_single_line_message(tmp_path, capsys, command, complaint):
    assert main(command.format(tmp_path).split()) == 2
    (line,) = capsys.readouterr().err.splitlines()
    assert complaint in line


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)
