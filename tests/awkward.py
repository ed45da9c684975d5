"""A small synthetic marketplace dataset in which nearly every row is an edge case."""

from datetime import datetime

NAN, INFINITY = float("nan"), float("inf")


def at(text: str | None) -> datetime | None:
    """Parse an ISO string as a wall-clock timestamp."""
    return datetime.fromisoformat(text) if text else None


def order(
    order_id: str, customer_id: str, status: str | None, *timestamps: str | None
) -> tuple:
    """Build an order row with optional purchase, approval, carrier, delivery and ETA timestamps."""
    return (
        order_id,
        customer_id,
        status,
        *map(at, timestamps),
        *[None] * (5 - len(timestamps)),
    )


def update(
    update_id: int, order_row: tuple, updated_at: str, exported_at: str | None = None
) -> tuple:
    """Build an order update row. `exported_at` defaults to `updated_at`."""
    return (update_id, *order_row, at(updated_at), at(exported_at or updated_at))


ORDERS = [
    # Purchased in New York's DST gap; delivered at noon on the estimated date, which is late.
    order(
        "o1",
        "c1",
        "delivered",
        "2024-03-10 02:30:00.9",
        "2024-03-10 03:30:01.1",
        "2024-03-11",
        "2024-03-20 12:00",
        "2024-03-20",
    ),
    # Never approved; delivered exactly on time, and exactly 90 days before o4 is purchased.
    order(
        "o2",
        "c2",
        "delivered",
        "2023-12-31 23:59:59",
        None,
        None,
        "2024-01-10",
        "2024-01-10",
    ),
    # Approved and delivered before purchase, with no estimated delivery date.
    order(
        "o3",
        "c3",
        "delivered",
        "2024-01-05 10:00",
        "2024-01-05 09:59:58.5",
        None,
        "2024-01-02",
    ),
    order(
        "o4",
        "c1",
        "delivered",
        "2024-04-09",
        "2024-04-09",
        "2024-04-08",
        None,
        "2024-04-01",
    ),
    # The purchase timestamp equals o2's delivery timestamp.
    order(
        "o5",
        "c4",
        "canceled",
        "2024-01-10",
        "2024-01-09",
        None,
        "2024-01-20",
        "2024-01-15",
    ),
    order("o6", "c5", "Canceled", "2024-02-29 08:00", None, None, None, "2024-03-05"),
    order("o7", "c5", None, "2024-06-01", "2024-06-03"),
    order(
        "o8",
        "nobody",
        "delivered",
        "2024-08-01",
        "2024-08-02",
        "2024-08-03",
        "2024-08-09",
        "2024-08-05",
    ),
    order(
        "o9",
        "c6",
        "DELIVERED",
        "2024-10-15",
        None,
        None,
        "2024-10-15 20:00",
        "2024-10-30",
    ),
    order(
        "o10",
        "c7",
        "delivered",
        "2024-11-02",
        "2024-11-02",
        None,
        "2024-11-04",
        "2024-11-20",
    ),
    order(
        "o11", "c6", "delivered", "2024-07-01", None, None, "2024-06-20", "2024-06-25"
    ),
]

CUSTOMERS = [
    ("c1", "b1", "01001", "São Vale", "AA"),
    ("c2", "b1", "01001", "sao vale", "AA"),
    ("c3", "b2", "1001", "São Vale", "BB"),
    ("c4", "b3", None, None, None),
    ("c5", "b4", "30000", None, None),
    ("c6", "b2", "40000", " porto  sul ", "CC"),
    ("c7", "b5", "50000", "ilha", "DD"),
    ("c8", "b6", "20000", "serra", None),
]

ORDER_ITEMS = [
    ("o1", 1, "p1", "s1", at("2024-03-12"), 10.125, 1.005),
    ("o1", 1, "p1", "s1", at("2024-03-12"), 10.125, 1.005),
    ("o1", 2, "p2", "s2", None, 10.13, None),
    ("o1", 3, "p30", "s1", None, 0.005, 0.0),
    ("o2", 1, "p1", "s1", None, None, 2.0),
    ("o2", 2, "p2", "s1", None, NAN, INFINITY),
    ("o3", 1, "p2", "s1", None, -2.675, 1.0),
    ("o3", 2, "p30", "ghost", None, 7.0, 1.0),
    ("o4", 1, "p4", "s1", None, 20.26, 3.0),
    ("o4", 2, "unlisted", "s3", None, 5.0, 1.0),
    ("o5", 1, "p5", "s1", None, 0.0, 0.0),
    ("o8", 1, "p30", "s3", None, None, None),
    ("o9", 1, "p1", "s2", None, 99999999.99, 0.01),
    ("new", 1, "p4", "s4", None, 8.0, 2.0),
]

PAYMENTS = [
    ("o1", 1, "credit_card", 3, 20.0),
    ("o1", 2, "not_defined", 1, 6.204),
    ("o1", 2, "voucher", 1, 6.2),
    ("o2", 1, None, None, None),
    ("o3", 1, "boleto", 0, -5.0),
    ("o3", 2, "not_defined", 1, 0.004),
    ("o3", 2, "not_defined", 1, 0.004),
    ("o3", 3, "Boleto", 1, 5.0),
    ("o5", 1, "credit_card", 1, -0.004),
    ("o6", 1, "credit_card", 1, 0.005),
    ("o7", 1, "credit_card", 1, 11.0),
    ("o8", 1, "debit_card", 1, NAN),
    ("o8", 2, "debit_card", 1, 40.0),
    ("o10", 1, "credit_card", 1, 15.5),
    ("new", 1, "boleto", 1, 10.0),
]

PRODUCTS = [
    ("p1", "casa", 10, 100, 1, 70000, 30, 20, 10),
    ("p2", "Casa", 20, 32767, 2, 0, 5, 5, 5),
    ("p30", "casa", 12, 90, 1, 60000, None, 22, 11),
    ("p4", None),
    ("p5", "jogos", 8, 50, 3, 300, 15, None, 12),
    ("never sold", None, None, None, None, 310, 14, 4, 12),
]

SELLERS = [
    ("s1", "01001", "são vale", "AA"),
    ("s2", "20000", None, None),
    ("s3", None, "serra", "BB"),
    ("s4", "60000", "além", "EE"),
    ("idle", "01001", "São Vale", "AA"),
]

_MESSAGE_WITH_QUOTES = 'disse "não",\r\nde novo \\'
_LONG_MESSAGE = 'line "one",\r\n' * 2000

REVIEWS = [
    (
        "r1",
        "o1",
        1,
        "ruim",
        _MESSAGE_WITH_QUOTES,
        at("2024-03-21"),
        at("2024-03-22 01:02"),
    ),
    (
        "r1",
        "o1",
        1,
        "ruim",
        _MESSAGE_WITH_QUOTES,
        at("2024-03-21"),
        at("2024-03-22 01:02"),
    ),
    ("r1", "o2", 5, None, "  bom 😀\t", at("2024-01-11"), at("2024-03-10 02:30:00.25")),
    ("r2", "o1", None, " ", "\n", None, None),
    ("r3", "o4", 9, None, None, at("2024-04-20")),
    ("r4", "o5", 2, "#1", _LONG_MESSAGE, at("2024-07-01")),
    ("r5", "gone", 3, '"', "palavras novas", at("2024-08-01")),
]

GEOLOCATION = [
    ("01001", -23.5, -46.6, "São Vale", "AA"),
    ("01001", -23.5, -46.6, "São Vale", "AA"),
    ("01001", -23.51, -46.61, "sa\u0303o \t vale ", "AA"),
    ("01001", 23.5, -46.62, "SAO VALE", None),
    ("01001", None, -46.0, "outra", "AA"),
    ("20000", -23.9, -46.3, "serra", None),
    ("20000", -23.9, -46.3, "serra", "BB"),
    ("30000", None, None, "  ", "CC"),
    ("30000", -10.0, None, None, None),
    ("40000", 0.0, 0.0, "b", "CC"),
    ("40000", -30.0, -51.0, "a", "CC"),
    # Nearby points on opposite sides of the antimeridian.
    ("50000", -16.8, 179.9, "ilha", "DD"),
    ("60000", -16.8, -179.9, "além", "EE"),
]

TRANSLATION = [("casa", "home"), ("jogos", "games"), ("vazia", "unused")]

ORDER_UPDATES = [
    # Out-of-order updates: the newer one is exported long before the older, then duplicated.
    update(
        2, order("o2", "c2", "canceled", "2023-12-31"), "2025-01-03", "2025-01-03 01:00"
    ),
    update(
        1,
        order("o2", "c2", "delivered", "2023-12-31"),
        "2025-01-02",
        "2025-02-20 00:00:00.5",
    ),
    update(
        2, order("o2", "c2", "canceled", "2023-12-31"), "2025-01-03", "2025-01-03 01:00"
    ),
    # Two updates with the same timestamp; the second changes the order's purchase month.
    update(3, order("o5", "c4", None, "2024-01-10"), "2025-01-05", "2025-01-06"),
    update(
        4,
        order("o5", "c8", "shipped", "2024-05-10"),
        "2025-01-05",
        "2025-01-06 00:00:01",
    ),
    update(5, order("o7", "c5", None, "2024-06-01"), "2025-01-07"),
    update(6, order("new", "c8", None, "2025-01-08"), "2025-01-08"),
    update(
        7,
        order(
            "new",
            "c8",
            "delivered",
            "2025-01-08",
            None,
            None,
            "2025-02-20",
            "2025-02-01",
        ),
        "2025-02-21",
    ),
]

CSV_RECORDS = [
    (1, "payments.csv", "payments", 'o1,1,"credit_card",,10.50'),
    (2, "payments.csv", "payments", 'o1,1,"open,2,10.50'),
    (3, "points.csv", "geolocation", "01001,north,-46.6,a,AA"),
    (4, "reviews.csv", "reviews", None),
]

TABLES = {
    "orders": ORDERS,
    "customers": CUSTOMERS,
    "order_items": ORDER_ITEMS,
    "payments": PAYMENTS,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "reviews": REVIEWS,
    "geolocation": GEOLOCATION,
    "translation": TRANSLATION,
    "order_updates": ORDER_UPDATES,
    "csv_records": CSV_RECORDS,
}
