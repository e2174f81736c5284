"""Raw table helpers for tests. All people, products and malformed records are synthetic."""

import random
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.operators import skew
from tillroll.sources.schemas import RAW_SCHEMAS

Rows = list[dict[str, Any]]

# This local time was skipped by the North American daylight saving transition.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)
NON_UTC_CONF = {"spark.sql.session.timeZone": "America/Los_Angeles"}

# Force large-input code paths on small tables: disable auto-broadcast and lower hot key thresholds.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    skew.MIN_INPUT_BYTES: "0",
    skew.MIN_HOT_ROWS: "8",
    skew.MIN_TASK_PERCENT: "0",
}

EDGE_CASE_NAMES = [
    "",
    " ",
    "NULL",
    "  padded name ",
    'Quote "in" the, middle',
    '"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "tab\tinside",
    "#hash",
    "Zoe\N{COMBINING DIAERESIS} Accent",
    "Zo\N{LATIN SMALL LETTER E WITH DIAERESIS} Accent",
    "\U0001f33f herb lover",
    "～ herb lover",
    "long " * 300,
    "long " * 150 + "lung " + "long " * 149,
]


def write_raw_tables(folder: Path, **tables: Rows) -> str:
    """Write all raw tables to a folder. Omitted tables are empty and omitted values are null."""
    folder.mkdir(exist_ok=True)
    for name, schema in RAW_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.pop(name, []), to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=100)
    assert not tables, f"not raw tables: {list(tables)}"
    return str(folder)


def read_rows(source: str | Path, table_name: str) -> Rows:
    """Read the rows of a raw table without Spark."""
    return pq.read_table(f"{source}/{table_name}.parquet").to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = [tuple(row) for row in df.select(*columns or "*").collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows produced by the largest task in the final stage."""
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def generate_messy_tables(seed: int) -> dict[str, Rows]:
    """Generate a small dataset with nulls in every column, duplicate rows and keys, and hot keys."""
    generator = _MessyShopGenerator(random.Random(seed))
    return {
        name: getattr(generator, name.removeprefix("raw_"))() for name in RAW_SCHEMAS
    }


class _MessyShopGenerator:
    def __init__(self, rng: random.Random):
        self.dice = rng
        edge_case_ids = ["", " padded", "～", "\U0001f33f"]
        self.customer_ids = [f"c{i}" for i in range(60)] + edge_case_ids
        self.order_ids = [
            f"{rng.getrandbits(24):06x}" for _ in range(500)
        ] + edge_case_ids
        self.store_ids = ["s0", "s1", "s2", "s3", ""]
        self.skus = [f"P{i}" for i in range(14)] + ["p0", "P0 ", ""]

    def customers(self) -> Rows:
        name_variants = [
            "Anna Berg",
            "anna  BERG",
            "Anna Borg",
            "Ana Berg",
            "Anna Bergs",
            "Bo Lindt",
        ]
        names = [
            *EDGE_CASE_NAMES,
            *(self._key(["Guest User", *name_variants]) for _ in range(70)),
        ]
        ids = (
            self.customer_ids[:55]
            + self.customer_ids[60:]
            + self.customer_ids[15:30] * 2
        )
        return self._spoil(
            [{"id": i, "name": n} for i, n in zip(ids, names, strict=True)]
        )

    def stores(self) -> Rows:
        opening_times = [
            datetime(2023, 5, 1, 23, 59, 59, 999900),
            datetime(2024, 2, 20),
            DST_GAP_TIMESTAMP,
        ]
        tax_rates = [0.0625, 0.05, 0.0, 1.5, -0.1, 0.07125, float("nan"), 0.04]
        return self._spoil(
            [
                {
                    "id": store_id,
                    "name": self.dice.choice(EDGE_CASE_NAMES[:6]),
                    "tax_rate": rate,
                }
                | {"opened_at": self.dice.choice(opening_times)}
                for store_id, rate in zip(
                    self.store_ids[:4] * 2, tax_rates, strict=True
                )
            ]
        )

    def products(self) -> Rows:
        return self._spoil(
            [self._product(sku) for sku in self.skus[:12] + self.skus[1:3]]
        )

    def supplies(self) -> Rows:
        return self._spoil(
            [
                {"id": self._key(["m0", "m1", "m2", ""]), "name": "flour"}
                | {
                    "cost": self.dice.randint(0, 90),
                    "perishable": self.dice.random() < 0.5,
                }
                | {"sku": self.dice.choice(self.skus[:10] + self.skus[13:])}
                for _ in range(50)
            ]
        )

    def orders(self) -> Rows:
        ids = (
            self.order_ids[:480]
            + self.order_ids[500:]
            + self.order_ids[1:20]
            + ["dup"] * 12
        )
        return self._spoil([self._order(order_id) for order_id in ids])

    def items(self) -> Rows:
        order_ids = [*self.order_ids, "dup"]
        return self._spoil(
            [
                {
                    "id": f"i{self.dice.randrange(9000)}",
                    "order_id": self._key(order_ids),
                }
                | {"sku": self._key(self.skus)}
                for _ in range(1800)
            ]
        )

    def order_changes(self) -> Rows:
        changes = []
        for change_id in range(120):
            order_id = self._key([*self.order_ids[10:25], *self.order_ids[470:], "dup"])
            op = self.dice.choice(["insert", "update", "update", "delete"])
            row = {} if op == "delete" else self._spoil([self._order(order_id)])[0]
            changed_at = datetime(2025, 1, 3) + timedelta(
                minutes=20 * self.dice.randrange(20)
            )
            changes.append(
                row | {"change_id": change_id, "op": op, "changed_at": changed_at}
            )
            changes[-1]["id"] = order_id
        return changes + self.dice.sample(changes, 15)

    def product_versions(self) -> Rows:
        timestamps = [
            datetime(2023, 12, 25) + timedelta(hours=84 * step) for step in range(24)
        ]
        return [
            self._product(self._key(self.skus[:11]))
            | {"version_id": version_id, "updated_at": self.dice.choice(timestamps)}
            for version_id in range(90)
        ]

    def customer_links(self) -> Rows:
        ids = self.customer_ids
        chain = list(zip(ids[20:45], ids[21:46], strict=True))
        star = [(ids[0], linked_id) for linked_id in [*ids[1:14], "unlisted", ""]]
        cycle = [(ids[50], ids[51]), (ids[51], ids[52]), (ids[52], ids[50])]
        edges = [*chain, *star, *cycle, (ids[53], ids[53]), ("loner", None)]
        return self._spoil([{"customer_id": a, "linked_id": b} for a, b in edges])

    def csv_lines(self) -> Rows:
        order_header = "id,customer,ordered_at,store_id,subtotal,tax_paid,order_total"
        timestamps = [
            "2024-03-10T02:30:00",
            "2024-02-29T23:59:59.999999",
            "2023-02-29T10:00:00",
            "",
        ]
        timestamps += [
            "2024-01-01T24:00:00",
            "2024-01-01 10:00:00",
            "2024-01-01T10:00:00.1234567",
        ]
        amounts = [
            "-5",
            "007",
            '"12"',
            '""',
            "+5",
            " 5",
            "1.0",
            "9223372036854775807",
            "٣",
        ]
        amounts += ["9223372036854775808", "-9223372036854775808", "0" * 30 + "1"]
        escaped_names = [
            name.replace('"', '""') for name in EDGE_CASE_NAMES if "\r\n" not in name
        ]
        customer_lines = [
            "ID,Name",
            "",
            "one",
            "a,b,c",
            'a,"open',
            'a,b"c',
            'a,"b"c',
            ",",
            'a,""""',
        ]
        files = {
            ("raw_customers", "a.csv"): [
                "ID,Name",
                *customer_lines,
                *(f'c,"{n}"' for n in escaped_names),
            ],
            ("raw_customers", "raw_orders %+ ü/=.csv"): [
                "id,name",
                "x, kept ",
                "x, kept ",
            ],
            ("raw_customers", "swapped.csv"): ["name,id", "Anna,c1"],
            ("raw_customers", "only_header.csv"): ["id,name"],
            ("raw_orders", "o.csv"): [order_header.upper(), "o,c", ""]
            + [f"o,c,{timestamp},s,1,2,3" for timestamp in timestamps]
            + [f"o,c,,s,1,{amount},3" for amount in amounts],
            ("raw_orders", "padded.csv"): [f"{order_header} ", "o,c,,s,1,2,3"],
            ("raw_items", "i.csv"): ["id,order_id,sku", "i,o,P1", ",,", "i,o"],
            ("raw_stores", "s.csv"): ["id,name,opened_at,tax_rate"]
            + [
                f"s,n,,{rate}"
                for rate in ["0.06", "1", "7%", ".5", "1.", "-0.1", "1e3", "NaN"]
            ],
            ("raw_supplies", "m.csv"): ["id,name,cost,perishable,sku"]
            + [
                f"m,n,1,{flag},P1"
                for flag in ["True", "fALSE", "yes", "1", "", " true"]
            ],
            ("raw_unheard_of", "u.csv"): ["a,b", "1,2"],
        }
        lines = [
            (*file, n, line)
            for file, text in files.items()
            for n, line in enumerate(text, 1)
        ]
        lines += [("raw_customers", "headless.csv", n, "id,name") for n in (2, 3)]
        self.dice.shuffle(lines)
        columns = ("line_id", "table_name", "file_name", "line_no", "line")
        return [
            dict(zip(columns, (n, *line), strict=True)) for n, line in enumerate(lines)
        ]

    def _key(self, keys: list[str]) -> str:
        """Sample a key with skew: the first key a third of the time, otherwise a uniform choice."""
        return keys[0] if self.dice.random() < 1 / 3 else self.dice.choice(keys)

    def _product(self, sku: str) -> dict[str, Any]:
        product_types = [
            "sandwich",
            "sandwich",
            "beverage",
            "beverage",
            "Sandwich",
            "merch",
            "",
            None,
        ]
        price = self.dice.choice([0, 250, 250, 500, 799, 1200, None])
        return {
            "sku": sku,
            "name": self._key([sku, "special"]),
            "description": " tasty ",
        } | {
            "type": self.dice.choice(product_types),
            "price": price,
        }

    def _order(self, order_id: str) -> dict[str, Any]:
        order_date = self.dice.choice(
            [
                datetime(2023, 12, 20) + timedelta(self.dice.randrange(25)),
                datetime(2023, 1, 1) + timedelta(self.dice.randrange(730)),
                datetime(2024, 3, 10),
            ]
        )
        minutes = self.dice.choice([0, 120, 150, 180, 211, 215, 720, 1440 - 1e-6])
        subtotal = self.dice.choice(
            [0, -810, 250, 500, 1000, 1049, 2000, 350_000, 90_000_000]
        )
        tax = round(subtotal * 0.05)
        return {
            "id": order_id,
            "customer": self._key(self.customer_ids),
            "ordered_at": order_date + timedelta(minutes=minutes),
            "store_id": self._key(self.store_ids),
            "subtotal": subtotal,
            "tax_paid": tax,
            "order_total": subtotal + tax + (self.dice.random() < 0.05),
        }

    def _spoil(self, rows: Rows) -> Rows:
        rows_with_nulls = [
            {
                name: None if self.dice.random() < 0.04 else value
                for name, value in row.items()
            }
            for row in rows
        ]
        return rows_with_nulls + self.dice.sample(
            rows_with_nulls, len(rows_with_nulls) // 12
        )
