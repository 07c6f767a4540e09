"""A small synthetic shop dataset for tests, consisting mostly of edge cases.

It covers nulls in every nullable column, duplicate rows and keys, hot keys with a third of a
table's rows, special floating-point values, Unicode homoglyphs, and timestamps on DST transitions
and interval boundaries.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet

ID = pa.int64()
TEXT = pa.string()
TIME = pa.timestamp("us")
DOUBLE = pa.float64()
MICROSECOND = timedelta(microseconds=1)

ORDER_COLUMNS = {
    "order_id": ID,
    "customer_id": ID,
    "order_date": TIME,
    "shipped_date": TIME,
    "status": TEXT,
    "load_ts": TIME,
}

CUSTOMER_IDS = [number for number in range(-20, 330) if number % 11 != 3]
ORDER_IDS = [number for number in range(-150, 1250) if number % 17 not in (4, 5)] + [
    2**62
]
HOT_CUSTOMER, HOT_ORDER, HOT_PRODUCT = 7, 120, 3

STATUSES = ["PLACED", "SHIPPED", "DELIVERED", "CANCELLED"]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "<NULL>",
    " N/A ",
    "un\N{KELVIN SIGN}nown",
    "it's ${x}\\",
    "\N{NO-BREAK SPACE}x",
    "\N{GRINNING FACE}",
]
EDGE_CASE_NUMBERS = [
    None,
    nan,
    inf,
    -inf,
    0.0,
    -0.0,
    -3.5,
    0.125,
    -0.125,
    1.005,
    1e-4,
    1e7,
    2.5e9,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1970, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(2024, 1, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2025, 1, 1),
    datetime(2026, 1, 1),
    datetime(2099, 1, 1),
]
EDGE_CASE_EMAILS = [
    "a@b@c.test",
    ".dotted@x.test",
    "dot..ted@x.test",
    "dotted.@x.test",
    "@x.test",
    "nodots@test",
    "ending@x.test.",
    "feeder@x.test\n",
    "invalid-email",
    "x" * 64 + "@x.test",
    "x" * 65 + "@x.test",
    "x" * 300 + "@x.test",
]
EDGE_CASE_RAW_FIELDS = [
    "",
    "  ",
    " 17 ",
    "17.0",
    "-5",
    "+5",
    "\u0661\u0662",
    "\ufeff12",
    "12\n",
    "9" * 18,
    "9" * 19,
    "2024-01-02",
    "2024-02-30 01:02:03",
    "2023-02-29 01:02:03",
    "2024-02-29 23:59:59",
    "2024-01-02 24:00:00",
    "2024-01-02 03:04:60",
    "2024-03-10 02:30:00",
    "2024-1-2 3:04:05",
    "2024-01-02T03:04:05",
    "0000-01-02 03:04:05",
    "0001-01-02 03:04:05",
    "1582-10-10 00:00:00",
]


def write_edge_case_shop(output_dir: Path, seed: int = 5) -> None:
    """Write every input table that the plans read as a Parquet file."""
    for name, table in _ShopBuilder(seed).tables().items():
        pyarrow.parquet.write_table(
            table, output_dir / f"{name}.parquet", row_group_size=500
        )


def _table(rows: list[tuple], **columns: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


class _ShopBuilder(random.Random):
    def tables(self) -> dict[str, pa.Table]:
        orders = [self.sound_order(order_id) for order_id in ORDER_IDS]
        return {
            "retail_customers": self.customers(),
            "retail_orders": self.orders(orders),
            "retail_order_items": self.items(),
            "retail_payments": self.payments(orders),
            "retail_products": self.products(),
            "baseline_orders": _table(
                [*orders[:700], self.sound_order(5000)], **ORDER_COLUMNS
            ),
            "order_feed": self.feed(orders),
            "order_reviews": self.reviews(),
            "quality_rules": _build_rules_table(),
            "field_contracts": _fields(),
            "defect_log": _build_defect_log(),
            **self.unrelated_tables(),
        }

    def mostly(
        self, default: object, edge_cases: list, edge_case_rate: float = 0.08
    ) -> object:
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def key(self, keys: list[int], hot_key: int) -> int | None:
        valid_key = self.mostly(self.choice(keys), [hot_key], 0.35)
        return self.mostly(valid_key, [None, 3, 4, 5, -999, 10**12])

    def time(self) -> datetime:
        return datetime(2024, 9, 1) + timedelta(
            milliseconds=10 * self.randrange(4_000_000_000)
        )

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows_with_duplicates = (
            rows + self.choices(rows, k=len(rows) // 12) + [rows[0]] * 30
        )
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def sound_order(self, order_id: int) -> tuple:
        order_date = self.time()
        status = self.choice(STATUSES)
        shipped_date = (
            order_date + timedelta(hours=self.randrange(90))
            if status in STATUSES[1:3]
            else None
        )
        two_days = timedelta(days=2)
        load_delay = self.choice([timedelta(hours=5), two_days, two_days + MICROSECOND])
        customer_id = self.mostly(self.choice(CUSTOMER_IDS), [HOT_CUSTOMER], 0.35)
        return (
            order_id,
            customer_id,
            order_date,
            shipped_date,
            status,
            order_date + load_delay,
        )

    def customers(self) -> pa.Table:
        def generate_email() -> str | None:
            local_part = "".join(
                self.choices("ab\U0001f600", [5, 5, 1], k=self.randint(5, 10))
            )
            address = f"{local_part}@{self.choice(['x.test', 'y.test'])}"
            raw_address = self.mostly(address, [f" {address.upper()} "])
            return self.mostly(raw_address, EDGE_CASE_EMAILS + EDGE_CASE_STRINGS, 0.3)

        homoglyphs = [
            "u\N{LATIN SMALL LETTER LONG S}",
            "\N{FULLWIDTH LATIN CAPITAL LETTER U}",
        ]
        edge_case_countries = [*EDGE_CASE_STRINGS, " de", *homoglyphs]
        rows = [
            (
                customer_id,
                generate_email(),
                self.mostly(self.choice(["IN", "US"]), edge_case_countries, 0.3),
                self.mostly(self.time() - timedelta(days=400), EDGE_CASE_TIMESTAMPS),
            )
            for customer_id in CUSTOMER_IDS + self.choices(CUSTOMER_IDS, k=60)
        ]
        columns = {
            "customer_id": ID,
            "email": TEXT,
            "country": TEXT,
            "created_at": TIME,
        }
        return _table(self.with_repeats(rows), **columns)

    def orders(self, valid_orders: list[tuple]) -> pa.Table:
        hot_key_orders = [self.sound_order(HOT_ORDER) for _ in range(600)]
        edge_case_statuses = [
            *EDGE_CASE_STRINGS,
            *STATUSES,
            "placed ",
            "INVALID_STATUS",
        ]
        rows = []
        for order_id, customer_id, order_date, shipped_date, status, load_ts in (
            valid_orders + valid_orders[::9] + hot_key_orders
        ):
            defect_rate = 0.004 if load_ts.month % 2 else 0.12
            rows.append(
                (
                    order_id,
                    self.mostly(customer_id, [None, 3, 14, 999_999_999], defect_rate),
                    self.mostly(order_date, EDGE_CASE_TIMESTAMPS, defect_rate),
                    self.mostly(
                        shipped_date,
                        [None, order_date, order_date - MICROSECOND],
                        defect_rate,
                    ),
                    self.mostly(status, edge_case_statuses, defect_rate),
                    self.mostly(
                        load_ts,
                        [datetime(2025, 7, 1), datetime(2025, 3, 9, 2, 30)],
                        0.02,
                    ),
                )
            )
        return _table(self.with_repeats(rows), **ORDER_COLUMNS)

    def items(self) -> pa.Table:
        rows = [
            (
                self.key(ORDER_IDS, HOT_ORDER),
                self.key(list(range(130)), HOT_PRODUCT),
                self.mostly(self.randint(1, 2), [None, 0, -1, 2**31 - 1]),
                self.mostly(
                    self.choice([9.99, 10.0, 10.01, 10.02, self.randrange(4000) / 100]),
                    EDGE_CASE_NUMBERS,
                ),
            )
            for _ in range(2400)
        ]
        columns = {
            "order_id": ID,
            "product_id": ID,
            "quantity": pa.int32(),
            "unit_price": DOUBLE,
        }
        return _table(self.with_repeats(rows), **columns)

    def payments(self, orders: list[tuple]) -> pa.Table:
        tolerance = timedelta(hours=72)
        delays = [
            timedelta(0),
            tolerance,
            -tolerance,
            tolerance + MICROSECOND,
            -tolerance - MICROSECOND,
            tolerance / 2,
        ]
        rows = [
            (
                self.mostly(payment_id, [payment_id - 1]),
                self.mostly(order_id, [None, 4, HOT_ORDER, HOT_ORDER], 0.3),
                self.mostly(
                    self.choice([10.0, round(self.lognormvariate(3, 2), 2)]),
                    EDGE_CASE_NUMBERS,
                ),
                self.mostly(
                    self.choice(["CARD", "UPI"]), [*EDGE_CASE_STRINGS, " wallet"]
                ),
                self.mostly(load_ts + self.choice(delays), EDGE_CASE_TIMESTAMPS),
            )
            for payment_id, (order_id, *_, load_ts) in enumerate(
                self.choices(orders, k=1100)
            )
        ]
        columns = dict(
            payment_id=ID, order_id=ID, amount=DOUBLE, method=TEXT, paid_at=TIME
        )
        zero_and_nan_rows = [
            (2000, None, amount, None, None) for amount in (0.0, -0.0, nan, nan)
        ]
        return _table(self.with_repeats(rows + zero_and_nan_rows), **columns)

    def products(self) -> pa.Table:
        attribute_type = pa.struct({"attr_name": TEXT, "attr_value": TEXT})
        dimension_fields = dict.fromkeys(
            ["length_cm", "width_cm", "height_cm"], pa.int32()
        )
        column_specs = {
            "title": (TEXT, [*EDGE_CASE_STRINGS, "x\t", "None"]),
            "description": (
                TEXT,
                [None, "-", "long " * 9000 + "a", "long " * 9000 + "b"],
            ),
            "list_price": (
                pa.decimal128(12, 2),
                [None, Decimal("9.50"), Decimal("100.00")],
            ),
            "weight_kg": (pa.float32(), [None, nan, -0.0, 0.0, 0.1]),
            "stock_level": (pa.int16(), [None, -3, 9, 10]),
            "is_active": (pa.bool_(), [None, True, False]),
            "launched_on": (pa.date32(), [None, date(1999, 1, 2), date(2024, 2, 29)]),
            "retired_on": (pa.date32(), [None]),
            "barcode": (pa.binary(), [None, b"", b"\xff", b"\xfe"]),
            "tags": (
                pa.list_(TEXT),
                [None, [], [None], ["a, b"], ["a", "b"], [None, "", "", "b"]],
            ),
            "attributes": (
                pa.list_(attribute_type),
                [None, [], [None], [("size", None), ("size", "M")]],
            ),
            "dimensions": (
                pa.struct(dimension_fields),
                [None, (None,) * 3, (9, 1, None), (10, 1, None)],
            ),
        }
        rows = [
            (product_id, *(self.choice(values) for _, values in column_specs.values()))
            for product_id in range(120)
        ]
        return _table(
            rows,
            product_id=ID,
            **{name: data_type for name, (data_type, _) in column_specs.items()},
        )

    def feed(self, orders: list[tuple]) -> pa.Table:
        max_gap = timedelta(hours=6)
        gaps = [
            timedelta(0),
            timedelta(minutes=50),
            max_gap,
            max_gap + MICROSECOND,
            9 * max_gap,
        ]
        last_received_at = dict.fromkeys(["web", "Web", "till"], datetime(2024, 3, 1))
        rows = []
        for line_id, order in enumerate(orders[150:750]):
            source = self.choice(list(last_received_at))
            last_received_at[source] += self.choice(gaps)
            fields = [
                "" if value is None else str(value).partition(".")[0] for value in order
            ]
            line = ",".join(
                self.mostly(field, EDGE_CASE_RAW_FIELDS, 0.1) for field in fields
            )
            raw_line = self.mostly(line, [None, "", ",,,,,", line + ","])
            rows.append((line_id, source, last_received_at[source], raw_line))
        return _table(
            rows, line_id=ID, source_name=TEXT, received_at=TIME, raw_line=TEXT
        )

    def reviews(self) -> pa.Table:
        rows = [
            (
                review_id,
                self.mostly(self.choice(ORDER_IDS), [4, HOT_ORDER]),
                self.choice([None, True, True, False]),
                self.mostly(self.time(), [datetime(2025, 7, 1)], 0.3),
            )
            for review_id in range(700)
        ]
        return _table(
            rows, review_id=ID, order_id=ID, is_bad=pa.bool_(), reviewed_at=TIME
        )

    def unrelated_tables(self) -> dict[str, pa.Table]:
        table_specs = {
            "customer": (ID, [None, 1, 2]),
            "orders": (TIME, EDGE_CASE_TIMESTAMPS),
            "lineitem": (DOUBLE, EDGE_CASE_NUMBERS),
            "nation": (pa.bool_(), [None]),
            "events": (TEXT, EDGE_CASE_STRINGS),
            "documents": (TEXT, ["word " * 5000 + "a", "word " * 5000 + "A"]),
            "embeddings": (
                pa.list_(pa.float32()),
                [None, [], [nan], [1.0, 2.0], [2.0, 1.0]],
            ),
        }
        return {
            name: _table(
                [(row_id, self.choice(values)) for row_id in range(60)],
                count=ID,
                value=data_type,
            )
            for name, (data_type, values) in table_specs.items()
        }


def _build_rules_table() -> pa.Table:
    rules = [
        ("retail_orders", "customer_id", "not_null", {"max_violation_pct": 50.0}),
        ("retail_orders", "customer_id", "not_null", {"max_violation_pct": nan}),
        ("retail_orders", "Customer_id", "not_null", {}),
        ("retail_orders", "order_id", "not_null", {}),
        (
            "retail_orders",
            "status",
            "allowed",
            {"allowed_values": ["PLACED", None, "it's ${x}\\"]},
        ),
        ("retail_orders", "status", "allowed", {}),
        ("retail_orders", "order_id", "allowed", {"allowed_values": ["1"]}),
        ("retail_orders", "status", "between", {"low": 1.0}),
        ("retail_orders", "shipped_date", "not_before", {"other_column": "order_date"}),
        (
            "retail_orders",
            "load_ts",
            "not_before",
            {"other_table": "x", "other_column": "order_date"},
        ),
        ("retail_orders", "shipped_date", "not_before", {"other_column": "status"}),
        ("retail_orders", "shipped_date", "not_before", {}),
        (
            "retail_products",
            "launched_on",
            "not_before",
            {"other_column": "retired_on"},
        ),
        ("retail_payments", "amount", "between", {}),
        ("retail_payments", "amount", "between", {"low": nan, "high": 100.0}),
        ("retail_payments", "amount", "between", {"low": 0.0, "high": inf}),
        ("retail_payments", "amount", "unique", {}),
        ("retail_products", "tags", "unique", {}),
        ("retail_products", "list_price", "between", {"low": 9.5, "high": 99.99}),
        ("retail_products", "weight_kg", "between", {"high": 0.1}),
        ("retail_payments", "order_id", "references", {"other_table": "retail_orders"}),
        ("baseline_orders", "order_id", "unique", {}),
        ("retail_orders", "order_id", "UNIQUE", {}),
    ]
    foreign_keys = [
        ("order_id", "order_id"),
        ("amount", "unit_price"),
        ("order_id", "quantity"),
    ]
    for child_col, parent_col in foreign_keys:
        parent = {"other_table": "retail_order_items", "other_column": parent_col}
        rules.append(("retail_payments", child_col, "references", parent))
    columns = {
        "rule_id": ID,
        **dict.fromkeys(["table_name", "column_name", "rule_type"], TEXT),
        **dict.fromkeys(["low", "high"], DOUBLE),
        "allowed_values": pa.list_(TEXT),
        **dict.fromkeys(["other_table", "other_column"], TEXT),
        "max_violation_pct": DOUBLE,
    }
    rows = [
        dict(zip(columns, [rule_id, *fields]), **params)
        for rule_id, (*fields, params) in enumerate(rules)
    ]
    return pa.Table.from_pylist(rows, pa.schema(columns))


def _fields() -> pa.Table:
    fields = [
        ("retail_orders", "status", "string", True),
        ("retail_orders", "status", "string", False),
        ("retail_orders", "Status", "string", False),
        ("retail_orders", "order_id", "BIGINT", True),
        (
            "retail_products",
            "attributes",
            "array<struct<attr_name:string,attr_value:string>>",
            False,
        ),
        ("baseline_orders", "order_id", "bigint", True),
    ]
    string_columns = dict.fromkeys(["table_name", "column_name", "data_type"], TEXT)
    rows = [(field_id, *field) for field_id, field in enumerate(fields)]
    return _table(rows, field_id=ID, **string_columns, is_required=pa.bool_())


def _build_defect_log() -> pa.Table:
    injected_at = datetime(2025, 1, 1)
    entry = (
        "defect_001",
        "orders",
        "a,b",
        "null_customer_id",
        100,
        "run_001",
        injected_at,
    )
    string_columns = dict.fromkeys(
        ["defect_id", "table_name", "column_name", "defect_type"], TEXT
    )
    other_columns = {
        "affected_row_count": pa.int32(),
        "injection_run_id": TEXT,
        "injected_at": TIME,
    }
    return _table([entry, entry], **string_columns, **other_columns)
