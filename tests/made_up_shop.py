"""Test data for a small retail chain, with learnable purchase patterns and data quality issues.

All people, places, products and corrupted text are synthetic.
"""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from functools import cache
from itertools import product

from tests.support import at

FIRST_DAY = date(2023, 1, 2)
LAST_DAY = date(2026, 2, 10)
NUM_CUSTOMERS = 900
CATEGORIES = ("Garden", "Kitchen", "Cycling", "Lighting", "Paint", "Toys")
PRODUCTS_PER_CATEGORY = 12
ONLINE_STORE_ID = 1
TOWNS = {store_id: f"Town {store_id}" for store_id in range(2, 10)}

_GIVEN_NAMES = (
    "Adelu Bórin Cato Doriel Édun Falka Gorin Hüldi Ivaro Jessun Kolbe Lunet".split()
)
_FAMILY_NAMES = [
    "".join(parts)
    for parts in product(
        "Ask Brül Corv Dunn Elm Frey Grim Hål Irk Jov".split(),
        "enby olmar uthe ipson".split(),
        ("", "wick", "dorf"),
    )
]
_DATE_FORMATS = ("{0:%Y-%m-%d}", "{0:%d/%m/%Y}", "{0.day}.{0.month}.{0.year}")

_EDGE_CASE_STORES = [
    ("2", "TOWN 2 store", "Town 2", "Hills"),
    (" 3", "town 3 store", "Elsewhere", "Coast"),
    ("+20", "o'dun-BAY 24H", " Padded ", ""),
    ("21", None, None, None),
    ("22", "über_markt", "", " "),
    ("23", "flat prices", "Fair", "Fairground"),
    *[(key, "no id", None, None) for key in (None, "", " ", "2.0", "2.0", "x")],
]
_EDGE_CASE_PRODUCTS = [
    ("900", "Never Priced", None, None),
    ("901", " Garden 0\xa0", "garden", "1.005"),
    ("902", 'Pot, "deep"\nand wide \\ 🌱', "", " 2e1 "),
    ("903", "", "Toys", ""),
    ("904", None, "Toys", "1"),
    ("904", "Second Try", "Toys", "1"),
    ("905", "Too Dear", "Toys", "99999999.995"),
    ("906", "Blank Cost", "Toys", " "),
    ("0100", "Taken Id", "Toys", "1"),
    *[(key, "No Id", "Toys", "1") for key in (None, "", "\t", "9223372036854775808")],
]
_EDGE_CASE_CUSTOMERS = [
    ("5001", " Zed\tQuill ", ' A, "B"\nC ', "29.02.2024", " Trade "),
    ("5002", "QUILL zed", "\xa0", "29.02.2023", ""),
    ("5003", "", None, None, None),
    ("5004", " ", "Town 2", "2020-01-01", "Household"),
    ("5005", None, "Town 2", "2020-01-01", "Household"),
    ("5005", "Yara Second", "Town 2", "1/1/2020", "Household"),
    ("5006", "Yara Secand", "Town 2", "2020-1-1", "Household"),
    ("5007", "Yara Secan", "Town 2", "01.01.2020", None),
    ("+5001", "Only Rejected", "Town 2", "0000-01-01", "Trade"),
    (
        "-9223372036854775808",
        "Lowest " + "Long" * 50,
        "Town 2",
        "2020-01-01 10:00",
        "Trade",
    ),
    ("5008", "Nothing Priced", "Town 3", "1.1.20", "Trade"),
    *[(key, "No Id", None, None, None) for key in (None, "", "\u2003", "5009.0", "٣")],
]
_EDGE_CASE_UPDATES = [
    ("5001", "Zed Quill", "Later", None, "Trade", at("2024-06-02")),
    ("5001", "Zed Quill", "Earlier", None, "Trade", at("2024-06-01 23:59:59.999999")),
    ("5001", "Zed Quill", "Overruled", None, "Trade", at("2024-07-01")),
    (" 5001", "Zed Quill", "Later", None, "Trade", at("2024-07-01")),
    ("5003", " ", "", "no date", None, at("2024-01-01")),
    ("5006", "Yara Secand", "Away", "2020-1-1", "Household", at("2024-01-01")),
    ("5006", "Yara Secand", "Town 2", "1.1.2020", "Household", at("2024-02-01")),
    ("6002", "New Second", None, None, None, at("2024-01-01")),
    ("-7", "New First", None, None, None, at("2024-02-01")),
    ("6003", None, None, None, None, at("2024-01-01")),
    *[(key, "No Id", None, None, None, at("2024-01-01")) for key in (None, " ", "x")],
]
_EDGE_CASE_ORDERS = [
    ("1", "quill  ZED", "20.9", " 1/6/2024\xa0", " Fulfilled ", at("2024-07-01")),
    ("1", "Zed Quill", "2", "2024-06-01", "cancelled", at("2024-06-01")),
    ("01", "Zed Quill", "2", "2024-06-01", "cancelled", at("2024-06-01")),
    ("2", None, "2", "2024-06-02", "fulfilled", at("2024-06-02")),
    ("2", "Zed Quill", "2", "2024-06-02", "fulfilled", at("2024-06-02")),
    ("3", "Zed Quill", "two", "2024-06-02", "fulfilled", at("2024-06-02")),
    ("+3", "Zed Quill", "2.1e1", "2.6.2024", "canceled", at("2024-06-03 00:00:01")),
    ("4", " ", "22", "2025-11-05", "pending", at("2025-11-05")),
    ("5", "Only Rejected", "404", "31/02/2024", "fulfilled", at("2024-03-01")),
    ("6", "Yará Secund", "", "2025-11-05", "\t", at("2025-11-05")),
    ("6", "Yará Secund", None, "2025-11-05", "fulfilled", at("2025-11-20")),
    ("7", "Nothing Priced", "3.0", "2025-11-05", "fulfilled", at("2025-11-05")),
    (
        "8",
        "Lowest " + "Long" * 49 + "Lung",
        "23",
        "2025-12-31",
        "fulfilled",
        at("2025-12-31"),
    ),
    ("9", "Zed Quill", "2", "2026-09-09", "fulfilled", at("2026-01-01")),
    ("10", "Zed Quill", "2", LAST_DAY.isoformat(), "CANCELLED", at("2026-02-10")),
    ("11", "Nothing Priced", "2", "2022-10-10", "fulfilled", at("2022-10-10")),
    ("9223372036854775807", "Zed Quill", "1e19", "2024-06-02", None, at("2024-06-02")),
    *[
        (key, "Zed Quill", "2", None, None, at("2024-01-01"))
        for key in (None, " ", "x", "x", "y")
    ],
]
_EDGE_CASE_ORDER_ITEMS = [
    ("1", "1", "Garden 0 ", "", "1.005", at("2024-06-01")),
    ("1", "1", "Garden 1", "5", "9", at("2024-05-01")),
    (" 1", "3", "Garden 1", "5", "9", at("2024-06-02")),
    ("2", "1", "garden  1", "2.9", ".75", at("2024-06-30 23:59:59.999999")),
    ("3", "3", 'Pot, "deep"\nand wide \\ 🌱', "-2.9", "1e1", at("2024-07-01")),
    ("4", "3", "", "0", " ", at("2024-06-02")),
    ("5", "3", None, "nan", "1", at("2024-06-02")),
    ("05", "4", None, "1e1", "-1.005", at("2025-11-05")),
    ("6", " ", "Toys 1", "1", "1", at("2024-06-02")),
    ("7", "3.0", "Toys 1", "1", "1", at("2024-06-02")),
    ("8", "3", "Toys 1", "2147483648", "1", at("2024-06-02")),
    ("9", "3", "Toys 1", "2147483647.9", "1", at("2024-06-02")),
    ("10", "3", "Toys 1", "1", "1,5", at("2024-06-02")),
    ("11", "2", "Toys 1", "1", "4000", at("2024-06-02")),
    ("12", "5", "Taken Id", "1", "1", at("2024-01-01")),
    ("13", "6", "Toys 1", "1", "0.01", at("2025-11-05")),
    ("14", "7", "Never Priced", "1", None, at("2025-11-05")),
    ("15", "10", "Toys 1", "1", "8", at("2026-02-10")),
    ("16", "11", "Never Priced", "1", None, at("2022-10-10")),
    ("-9223372036854775808", "404", "Toys 1", "1", "8", at("2024-01-01")),
    *[(f"2{n}", "8", f"Paint {n}", "1", "5", at("2026-01-01")) for n in range(8)],
    *[
        (f"3{category_index}{n}", "4", f"{category} {n}", "1", "7", at("2025-11-04"))
        for (category_index, category), n in product(enumerate(CATEGORIES), range(8))
    ],
    *[
        (key, "1", "Toys 1", "1", "1", at("2024-06-01"))
        for key in (None, "", "x", "x", "1.0")
    ],
]


@cache
def tables() -> dict[str, list[tuple]]:
    """Return each export's raw text rows in read order. Feed rows include an arrival timestamp."""
    rng = random.Random(20)
    names = rng.sample(
        [f"{a} {b}" for a, b in product(_GIVEN_NAMES, _FAMILY_NAMES)], NUM_CUSTOMERS
    )
    customers, updates, orders, order_items = [], [], [], []
    for customer_id, name in enumerate(names, start=1):
        home_store_id = rng.choice(list(TOWNS))
        segment = rng.choice(["Trade", "Household", "Household"])
        signup_date = FIRST_DAY + timedelta(rng.randrange(-200, 900))
        reported_segment = segment if rng.random() < 0.85 else None
        customers.append(
            (
                str(customer_id),
                name,
                TOWNS[home_store_id],
                _format_date_randomly(signup_date, rng),
                reported_segment,
            )
        )
        if rng.random() < 0.1:
            updated_at = _noon_utc(FIRST_DAY + timedelta(rng.randrange(1000)))
            updates.append(
                (
                    str(customer_id),
                    name,
                    "Newtown",
                    signup_date.isoformat(),
                    segment,
                    updated_at,
                )
            )

        preferred_category = rng.choice(CATEGORIES)
        cancel_rate = rng.choice([0.03, 0.03, 0.03, 0.35])
        for day in _generate_order_dates(signup_date, rng):
            order_id = str(1000 + len(orders))
            store_id = ONLINE_STORE_ID if rng.random() < 0.2 else home_store_id
            is_cancelled = rng.random() < cancel_rate + (
                0.1 if store_id == ONLINE_STORE_ID else 0
            )
            status = (
                "cancelled"
                if is_cancelled
                else rng.choice(["fulfilled"] * 9 + ["Sent", None])
            )
            name_on_order = (
                " ".join(reversed(name.split())) if rng.random() < 0.25 else name
            )
            orders.append(
                (
                    order_id,
                    name_on_order,
                    f"{store_id}.0",
                    _format_date_randomly(day, rng),
                    status,
                    _noon_utc(day),
                )
            )
            for category, product_index in _generate_basket(preferred_category, rng):
                quantity = (
                    rng.randint(2, 6)
                    if segment == "Trade"
                    else rng.choice([1, 1, 1, 2])
                )
                product_name = f"{category} {product_index}"
                price = f"{5 + product_index}.{rng.randrange(100):02d}"
                raw_quantity = (
                    None if quantity == 1 and rng.random() < 0.3 else f"{quantity}.0"
                )
                order_items.append(
                    (
                        str(1000 + len(order_items)),
                        order_id,
                        product_name,
                        raw_quantity,
                        price,
                        _noon_utc(day),
                    )
                )

    update_delay = timedelta(30)
    orders += [
        (*row[:4], "cancelled", row[5] + update_delay) for row in rng.sample(orders, 80)
    ]
    order_items += [
        (*row[:3], "7", row[4], row[5] + update_delay)
        for row in rng.sample(order_items, 200)
    ]
    return {
        "stores": _generate_stores() + _EDGE_CASE_STORES,
        "products": _generate_products() + _EDGE_CASE_PRODUCTS,
        "customers": customers + _EDGE_CASE_CUSTOMERS,
        "customer_updates": updates + _EDGE_CASE_UPDATES,
        "orders": orders + _EDGE_CASE_ORDERS,
        "order_items": order_items + _EDGE_CASE_ORDER_ITEMS,
    }


def _generate_stores() -> list[tuple]:
    regions = ("Coast", "Plains", "Hills")
    physical_stores = [
        (str(n), f"{town} store", town, regions[n % 3]) for n, town in TOWNS.items()
    ]
    return [(str(ONLINE_STORE_ID), "web shop", None, "Online"), *physical_stores]


def _generate_products() -> list[tuple]:
    return [
        (
            str(100 * category_index + product_index),
            f"{category} {product_index}",
            category,
            f"{3 + product_index}.10",
        )
        for category_index, category in enumerate(CATEGORIES, start=1)
        for product_index in range(PRODUCTS_PER_CATEGORY)
    ]


def _generate_order_dates(signup_date: date, rng: random.Random) -> list[date]:
    """Sample order dates until churn at a per-customer rate, higher on Saturdays and in December."""
    daily_rate = rng.choice([0.003, 0.008, 0.025])
    lifetime_days = int(rng.expovariate(1 / 900))
    days = (
        signup_date + timedelta(offset)
        for offset in range(min(lifetime_days, (LAST_DAY - signup_date).days))
    )
    return [
        day
        for day in days
        if day >= FIRST_DAY
        and rng.random()
        < daily_rate * (2 if day.weekday() == 5 else 1) * (2 if day.month == 12 else 1)
    ]


def _generate_basket(
    preferred_category: str, rng: random.Random
) -> list[tuple[str, int]]:
    """Generate a basket, usually from the preferred category and often a three-product bundle."""
    category = preferred_category if rng.random() < 0.7 else rng.choice(CATEGORIES)
    if rng.random() < 0.3:
        bundle_start = rng.randrange(0, PRODUCTS_PER_CATEGORY, 3)
        return [
            (category, product_index)
            for product_index in range(bundle_start, bundle_start + 3)
        ]
    return [
        (category, rng.randrange(PRODUCTS_PER_CATEGORY))
        for _ in range(rng.randrange(4))
    ]


def _format_date_randomly(day: date, rng: random.Random) -> str:
    return rng.choice(_DATE_FORMATS).format(day)


def _noon_utc(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, 12, tzinfo=UTC)
