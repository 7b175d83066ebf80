"""Small test deliveries. All rows are synthetic, and many are deliberately corrupt."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from martwright.schema import (
    CAMPAIGN_SENDS,
    CATEGORIES,
    CSV_RECORDS,
    CUSTOMERS,
    DELETE_REQUESTS,
    FOLLOWUP_ORDERS,
    GEOLOCATION,
    ITEMS,
    ORDER_UPDATES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RAW_TABLES,
    REVIEWS,
    SELLERS,
    Table,
)

# A valid delivery, small enough to compute every mart by hand.
SIX_ORDERS = {
    CUSTOMERS: [
        ("c1", "u1", None, None, "SP"),
        ("c2", "u1", None, None, "SP"),
        ("c3", "u2", None, None, "RJ"),
        ("c4", "u3", None, None, "RJ"),
        ("c5", "u4", None, None, "MG"),
        ("c6", "u5", None, None, "MG"),
    ],
    CATEGORIES: [("cama", "bed")],
    PRODUCTS: [("p1", "cama"), ("p2", "jogos"), ("p3", None)],
    SELLERS: [("s1",)],
    ORDERS: [
        (
            order_id,
            customer_id,
            status,
            purchased_at,
            None,
            shipped_at,
            delivered_at,
            due_at,
        )
        for order_id, customer_id, status, purchased_at, shipped_at, delivered_at, due_at in [
            (
                "o1",
                "c1",
                "delivered",
                "2017-01-01 12:00",
                "2017-01-02",
                "2017-01-06",
                "2017-01-10",
            ),
            (
                "o2",
                "c2",
                "delivered",
                "2018-02-05",
                "2018-02-06",
                "2018-02-15 12:00",
                "2018-02-15",
            ),
            ("o3", "c3", "delivered", "2017-01-02", "2017-01-03", None, "2017-01-20"),
            ("o4", "c4", "canceled", "2017-01-15", "2017-01-16", None, "2017-01-30"),
            (
                "o5",
                "c5",
                "delivered",
                "2017-01-20",
                "2017-01-21",
                "2017-01-25",
                "2017-01-25",
            ),
            (
                "o6",
                "c6",
                "delivered",
                "2018-02-01",
                "2018-02-02",
                "2018-02-04",
                "2018-02-10",
            ),
        ]
    ],
    ITEMS: [
        ("o1", 1, "p1", "s1", None, 100, 10),
        ("o1", 2, "p2", "s1", None, 50, 5),
        ("o2", 1, "p1", "s1", None, 40, 4),
        ("o3", 1, "p3", "s1", None, 20, 2),
        ("o4", 1, "p1", "s1", None, 30, 3),
        ("o6", 1, "p1", "s1", None, 60, 6),
    ],
    PAYMENTS: [
        ("o1", 1, "credit_card", 3),
        ("o1", 2, "voucher", 1),
        ("o2", 1, "bank_slip", 1),
    ],
    REVIEWS: [
        ("r1", "o1", 5, None, None, "2017-01-07"),
        ("r2", "o1", 2, None, None, "2017-01-09"),
        ("r3", "o2", 3, None, None, "2018-02-16"),
        ("r4", "o3", 1, None, None, "2017-01-25"),
        ("r5", "o6", 4, None, None, "2018-02-05"),
    ],
}

EDGE_CASE_TEXTS = [
    "",
    " ",
    "NULL",
    "  padded  ",
    'a "quoted" word, and a comma',
    '"',
    '""',
    "two\nlines",
    "carriage\rreturn",
    "both\r\nends\n",
    "back\\slash\\",
    '\\"',
    "# not a comment",
    "tab\there",
    "café",
    "cafe\u0301",
    "\U0001f621 never arrived",
    "00123",
]


def generate_messy_rows(seed: int, orders: int = 240) -> dict[Table, list[tuple]]:
    """Generate a low-cardinality delivery with frequent ties, duplicates, conflicts and nulls."""
    gen = _RowGenerator(seed, orders)
    rows = {
        CATEGORIES: gen.rows(
            8, lambda: (gen.category(), gen.of("a", "b", "C", "Unknown", ""))
        ),
        CUSTOMERS: gen.rows(
            orders, lambda: (gen.customer(), gen.person(), *gen.address())
        ),
        SELLERS: gen.rows(12, lambda: (gen.seller(), *gen.address())),
        GEOLOCATION: gen.rows(80, gen.point),
        PRODUCTS: gen.rows(60, gen.product_row),
        ORDERS: gen.rows(orders * 2, gen.order_row),
        ITEMS: gen.rows(orders * 3, gen.item_row),
        PAYMENTS: gen.rows(orders, gen.payment_row),
        REVIEWS: gen.rows(orders * 2, gen.review_row),
    }
    updates = [
        (n, gen.time(), *row) for n, row in enumerate(gen.rows(orders, gen.order_row))
    ]
    updates += [(-n - 1, gen.time(), *row) for n, row in enumerate(rows[ORDERS][:20])]
    updates += [
        (n + 10**6, time, row[0], *gen.order_row()[1:])
        for n, time, *row in updates[:20]
    ]
    rows[ORDER_UPDATES] = updates + updates[::7]
    parent_tables = [ORDERS, CUSTOMERS, PRODUCTS, SELLERS, CATEGORIES, ITEMS] + [
        ORDERS
    ] * 4
    delete_targets = [gen.of(*parent_tables) for _ in range(orders // 3)]
    rows[DELETE_REQUESTS] = [
        (n, table.staging_name, gen.of(gen.of(*rows[table])[0], gen.order()))
        for n, table in enumerate(delete_targets)
    ]
    rows[CSV_RECORDS] = [
        (n, *record) for n, record in enumerate(_generate_csv_records(rows, gen))
    ]
    sends = [(n, *row) for n, row in enumerate(gen.rows(orders * 2, gen.send_row))]
    no_holdout_send = (-1, "no holdout", "u1", "treatment", gen.time())
    rows[CAMPAIGN_SENDS] = [*sends, *sends[::9], no_holdout_send]
    rows[FOLLOWUP_ORDERS] = gen.rows(orders * 3, gen.followup_row)
    return rows


def csv_record(row: tuple) -> str:
    def format_field(value) -> str:
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        return "" if value is None else str(value)

    return ",".join(map(format_field, row))


def _generate_csv_records(
    rows: dict[Table, list[tuple]], gen: _RowGenerator
) -> list[tuple]:
    records = [("lost.csv", "nowhere", 1, "a"), ("lost.csv", "nowhere", 2, "b")]
    for table in RAW_TABLES:
        for num_rows in range(6):
            lines = [
                'a "broken header',
                *(csv_record(gen.of(*rows[table])) for _ in range(num_rows)),
            ]
            if num_rows > 3:
                lines[-1] += gen.of(",", '"', "x", ',"open')
            file_name = f"{table.name}_{num_rows}.csv"
            records += [
                (file_name, table.staging_name, n + 1, line)
                for n, line in enumerate(lines)
            ]
    return records


class _RowGenerator:
    def __init__(self, seed: int, orders: int):
        self.random = random.Random(seed)
        self.orders = orders

    def of(self, *values):
        return self.random.choice(values)

    def rows(self, count: int, make_row) -> list[tuple]:
        rows = [
            tuple(
                None if self.random.random() < 0.06 else value for value in make_row()
            )
            for _ in range(count)
        ]
        rows += self.random.choices(rows, k=count // 8)
        self.random.shuffle(rows)
        return rows

    def key(self, prefix: str, cardinality: int) -> str:
        if self.random.random() < 0.04:
            near_duplicates = f"{prefix.upper()}1", f"{prefix}1 "
            return self.of("", *near_duplicates, prefix * 33, "\uff5e", "\U0001f600")
        return f"{prefix}{self.random.randrange(cardinality)}"

    def order(self) -> str:
        return self.key("o", self.orders)

    def customer(self) -> str:
        return self.key("c", self.orders // 2)

    def person(self) -> str:
        return self.key("u", self.orders // 2)

    def seller(self) -> str:
        return self.key("s", 7)

    def category(self) -> str:
        return self.of("k1", "k2", "k3", "k4", "k5", "K1", "k" * 51)

    def amount(self) -> Decimal:
        return Decimal(
            self.of("0", "0.01", "-5.25", "10", "10.01", "10.02", "19.99", "250.50")
        )

    def time(self) -> datetime:
        """Return a random timestamp. Some fall in the session time zone's DST gap on 2023-03-12."""
        days = self.of(
            0, self.random.randrange(-20, 20), self.random.randrange(-450, 450)
        )
        return datetime(2023, 3, 12) + timedelta(
            days=days, minutes=self.of(0, 30, 725), microseconds=self.of(0, 0, 0, 1)
        )

    def address(self) -> tuple:
        zip_prefix = self.of(
            "00100", "100", "20000", "30000", "40000", "99999", "123456"
        )
        return (
            zip_prefix,
            self.of(*EDGE_CASE_TEXTS, "x" * 51),
            self.of("AA", "AA", "BB", "aa", "", "CCC"),
        )

    def point(self) -> tuple:
        zip_prefix, city, state = self.address()
        lat = Decimal(
            self.of("0", "-10.000000000000001", "-10", "-12.5", "90", "90.5", "33.3")
        )
        return (
            zip_prefix,
            lat,
            Decimal(self.of("0", "-50", "-48.25", "180", "-181")),
            city,
            state,
        )

    def product_row(self) -> tuple:
        return (
            self.key("p", 30),
            self.category(),
            *(self.of(0, -1, 5, 700) for _ in range(7)),
        )

    def order_row(self) -> tuple:
        status = self.of(
            *["delivered"] * 12, "canceled", "unavailable", "shipped", "Delivered", ""
        )
        purchased_at = self.time()
        delays = (self.of(-1, 0, 0.5, 7, 14, 14.5, 21, 30, 45) for _ in range(4))
        event_times = (purchased_at + timedelta(days=delay) for delay in delays)
        return self.order(), self.customer(), status, purchased_at, *event_times

    def send_row(self) -> tuple:
        arm = self.of("treatment", "treatment", "control", "Control")
        return self.of("spring", "SPRING", "autumn"), self.person(), arm, self.time()

    def followup_row(self) -> tuple:
        order_id = self.random.randrange(self.orders * 4)
        purchased_at = self.time()
        status = self.of("delivered", "delivered", "shipped")
        delay = timedelta(self.of(0, 0, 30))
        return order_id, self.customer(), status, purchased_at + delay, self.amount()

    def item_row(self) -> tuple:
        line_number = self.of(1, 2, 3, 4)
        product_id = self.key("p", 30)
        line_item = self.order(), line_number, product_id, self.seller(), self.time()
        return *line_item, self.amount(), self.amount()

    def payment_row(self) -> tuple:
        payment_type = self.of("voucher", "VOUCHER", "credit_card", "t" * 21)
        return (
            self.order(),
            self.of(1, 2, 3),
            payment_type,
            self.of(0, 1, 12),
            self.amount(),
        )

    def review_row(self) -> tuple:
        score = self.of(0, 1, 1, 2, 3, 4, 5, 5, 6)
        texts = self.of(*EDGE_CASE_TEXTS), self.of(*EDGE_CASE_TEXTS)
        return (
            self.key("r", self.orders * 2),
            self.order(),
            score,
            *texts,
            self.time(),
            self.time(),
        )
