"""Builders for test source tables. All IDs, titles and malformed lines are synthetic."""

import math
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from merchflow.sources.erp_lines import HEADER
from merchflow.sources.schemas import SCHEMAS
from merchflow.sources.tables import ARCHIVE_NAMES, EXTRACT_NAMES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

EDGE_CASE_TEXTS = [
    "Château d'Essai",
    " CHA\N{COMBINING CIRCUMFLEX ACCENT}TEAU \t d'essai ",
    'a;b "c" \\ d\\',
    '"',
    '""',
    '\\"',
    "line\nbreak",
    "carriage\r\nreturn\r",
    "\n",
    " ",
    "# not a comment",
    "null",
    "\N{WINE GLASS}\N{ZERO WIDTH SPACE}",
    "long " * 2_000,
]

_NUMBER_CELLS = (
    "|| |7| 7 |007|-0|12.0|2.5|3.5|-2.5|-2.7|0.5|2.500000000000000000000000000000000000000001|2.4999999999999999999"
    "|2147483647|2147483647.5|2147483648|-2147483648.5|9223372036854775807|9223372036854775807.5"
    "|00000000000000000000000000000000000000000012.50|99999999999999999999999999|12,5|12 €|1e3|+3|.5|5.|--1|\t4|4\n"
    '|NaN|"4"|٣'
).split("|")


def to_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the source's schema. Missing columns are null, except `row_no`, which increments from 1."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in SCHEMAS[table_name].items()
        }
    )
    return pa.Table.from_pylist(
        [{"row_no": row_no, **row} for row_no, row in enumerate(rows, 1)], schema
    )


def write_sources(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def make_catalogue_extracts(
    prices: Iterable[float | None], first_id: int = 1
) -> dict[str, list[dict]]:
    """Build clean ERP, liaison and web extracts with one product per price, each with two units sold."""
    products = dict(enumerate(prices, first_id))
    return {
        "raw_erp": [
            {"product_id": product_id, "price": price}
            for product_id, price in products.items()
        ],
        "raw_liaison": [
            {"product_id": product_id, "id_web": f"w{product_id}"}
            for product_id in products
        ],
        "raw_web": [
            {"sku": f"w{product_id}", "post_type": "product", "total_sales": 2}
            for product_id in products
        ],
    }


def make_archive_tables(
    extracts_by_month: Mapping[date, dict],
) -> dict[str, list[dict]]:
    """Combine each month's three extracts into archive tables, adding `extract_date` to every row."""
    return {
        archive: [
            {**row, "extract_date": month}
            for month, tables in extracts_by_month.items()
            for row in tables[extract]
        ]
        for archive, extract in zip(ARCHIVE_NAMES, EXTRACT_NAMES)
    }


class EdgeCaseGenerator:
    """Generate random tables with low-cardinality keys and timestamps, and frequent nulls, ties and key collisions."""

    PRODUCTS = 90
    MONTHS = [date(2026, month, 15) for month in range(1, 6)]

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        num_products = self.PRODUCTS
        return {
            "raw_erp": self._delivery(self._erp_row() for _ in range(2 * num_products)),
            "raw_liaison": self._delivery(
                self._bridge_row() for _ in range(2 * num_products)
            ),
            "raw_web": self._delivery(self._post() for _ in range(5 * num_products)),
            "erp_files": self._delivery(self._line() for _ in range(5 * num_products)),
            "erp_archive": self._archive(
                (self._erp_row() for _ in range(9 * num_products)), self.MONTHS
            ),
            "liaison_archive": self._archive(
                (self._bridge_row() for _ in range(7 * num_products)), self.MONTHS[::2]
            ),
            "web_archive": self._archive(
                (self._post() for _ in range(15 * num_products)), self.MONTHS
            ),
            "erp_changes": self._feed(
                self._erp_change() for _ in range(3 * num_products)
            ),
            "web_changes": self._feed(self._post() for _ in range(8 * num_products)),
            "purchase_prices": self._delivery(
                self._cost() for _ in range(8 * num_products)
            ),
        }

    def _mostly(self, default: object, *edge_cases: object) -> object:
        return (
            default if self.random.random() < 0.75 else self.random.choice(edge_cases)
        )

    def _product_id(self) -> int | None:
        return self._mostly(
            self.random.randrange(self.PRODUCTS), None, 7, 7, 7, -1, 2**63 - 1, -(2**63)
        )

    def _sku(self, key: int | None) -> str | None:
        malformed_skus = [
            f" {key}  ",
            f"00{key}",
            f"{key}.0",
            f"\t{key}",
            f"V{key}",
            f"v{key}",
            f"{key}\N{NO-BREAK SPACE}",
        ]
        return self._mostly(
            str(key), *malformed_skus, None, "", "  ", "n/a", "7", "0.0"
        )

    def _time(self) -> datetime:
        """Return a timestamp near the Central European daylight saving time gap."""
        hours = self.random.choice([0, 1, 2, 3, 26, 27, 200])
        microseconds = self._mostly(0, 1, -1)
        return datetime(2026, 3, 29) + timedelta(hours=hours, microseconds=microseconds)

    def _erp_row(self) -> dict:
        price = round(self.random.lognormvariate(3, 0.8), self.random.choice([-1, 2]))
        return {
            "product_id": self._product_id(),
            "onsale_web": self.random.choice([0, 1, None]),
            "price": self._mostly(
                price, None, math.nan, 0.0, -0.0, -4.5, 1.005, 0.285, 10 * round(price)
            ),
            "stock_quantity": self._mostly(self.random.randrange(30), None, -3, 0),
            "stock_status": self._mostly(
                "instock", "outofstock", None, "", " ", "InStock "
            ),
        }

    def _cost(self) -> dict:
        row = self._erp_row()
        month = date(2026, self.random.randrange(1, 9), self._mostly(1, 15))
        return {
            "product_id": row["product_id"],
            "price_month": month,
            "purchase_price": row["price"],
        }

    def _bridge_row(self) -> dict:
        product_id = self._product_id()
        return {
            "product_id": product_id,
            "id_web": self._sku(
                self._mostly(product_id, product_id, product_id, self._product_id())
            ),
        }

    def _post(self) -> dict:
        return {
            "sku": self._sku(self._product_id()),
            "post_type": self._mostly("product", "attachment", "Product", "", None),
            "post_modified": self._mostly(self._time(), None, datetime(2019, 1, 1)),
            "post_date": self._mostly(
                datetime(self.random.choice([2020, 2021]), 12, 31, 23, 30), None
            ),
            "total_sales": self._mostly(
                self.random.randrange(40), None, 0, -3, 100_001
            ),
            "average_rating": self._mostly(4.5, math.nan, None),
            "post_title": self._mostly(
                self.random.choice(EDGE_CASE_TEXTS),
                None,
                "",
                f"Cuvée {self.random.random()}",
            ),
            "post_excerpt": self._mostly("<p>Souple&nbsp;et frais</p>", None, ""),
        }

    def _erp_change(self) -> dict:
        return {
            **self._erp_row(),
            "is_deleted": self._mostly(False, True, None),
            "changed_at": self._time(),
        }

    def _line(self) -> dict:
        fields = [
            self._mostly(str(self.random.randrange(self.PRODUCTS)), *_NUMBER_CELLS)
            for _ in range(4)
        ]
        line = ";".join([*fields, self._mostly("instock", "", ' "x" ', "a;b")])
        line = self._mostly(
            line, line, None, "", "  ", HEADER, f" {HEADER}", "1;2", ";;;;"
        )
        return self._mostly(
            {
                "file_name": self.random.choice(["north.csv", "south.csv"]),
                "line_text": line,
            },
            {"file_name": "sound.csv", "line_text": "7;1;9.5;3;instock"},
            {"file_name": "", "line_text": HEADER},
        )

    def _delivery(self, rows: Iterable[dict]) -> list[dict]:
        rows = list(rows)
        row_numbers = self.random.sample(range(-5, 3 * len(rows)), len(rows))
        return [{**row, "row_no": row_no} for row, row_no in zip(rows, row_numbers)]

    def _archive(self, rows: Iterable[dict], months: list[date]) -> list[dict]:
        return self._delivery(
            {**row, "extract_date": self.random.choice(months)} for row in rows
        )

    def _feed(self, rows: Iterable[dict]) -> list[dict]:
        messages = [
            {**row, "change_id": row["row_no"], "sent_at": self._time()}
            for row in self._delivery(rows)
        ]
        messages_with_duplicates = messages + self.random.choices(
            messages, k=len(messages) // 4
        )
        return self.random.sample(
            messages_with_duplicates, len(messages_with_duplicates)
        )
