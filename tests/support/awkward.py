"""Generate a small random source dataset with the edge cases that the schemas allow.

All names, numbers and corrupted values are synthetic. Values are sampled from short lists so that
nulls, ties, duplicate rows, name collisions and orphaned foreign keys occur frequently.
"""

import random
from datetime import datetime, timedelta

from tallystar.sources.schemas import TABLE_SCHEMAS, TEXT
from tests.support.tables import make_change

_CODES = [
    "AAAAA",
    "aaaaa",
    "BB",
    "BB ",
    " BB",
    "",
    "C😀😀",
    "D😀😀😀",
    "TOOLONG",
    "Ｚ",
    "😀",
    "É1",
]
_NAMES = [
    "Acme",
    "acme",
    "Acme ",
    " Acme",
    "",
    "Café",
    "Café",
    "Ｚeta",
    "😀" * 20,
    None,
]
_LONG_NAMES = ["😀" * 21, "x" * 40, "x" * 41]
_COUNTRIES = ["Nord", "NORD", "Sud ", "", None, "x" * 15]
_PHONES = ["555-01", "(555) 01", "555-02", "5 5 5 0 3", "000-0000", "n/a", "", None]
_PRICES = [
    "0",
    "10",
    "10",
    "30",
    "30.0001",
    "0.0125",
    "0.0001",
    "-4.5",
    "1234.5678",
    None,
]
_MAX_PRICE = "999999999999999.9999"
_QUANTITIES = [1, 1, 1, 2, 3, 7, 0, -1, -3, 32767, -32768, None]
_DISCOUNTS = [
    0.0,
    0.0,
    0.0,
    0.1,
    0.15000000596046448,
    1 / 3,
    0.5,
    1.0,
    1.5,
    -0.05,
    -0.0,
]
_EDGE_CASE_DISCOUNTS = [
    0.1234565,
    5e-7,
    4e-7,
    -5e-7,
    2.5,
    1234.5,
    float("nan"),
    float("-inf"),
    None,
]
_FREIGHTS = [
    "0",
    "0.0001",
    "10",
    "499.99",
    "500",
    "500.0005",
    "1234.5675",
    "-7",
    "100",
    None,
]
_OUTLIER_ID = 1 << 40

# Covers midnights, month and year ends, a leap day, and hours skipped or repeated by DST changes.
_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "2021-12-31 23:59:59.999999",
        "2022-01-01",
        "2022-02-15 06:00",
        "2023-01-31 18:00",
        "2023-02-01",
        "2023-03-12 02:30",
        "2023-03-26 02:30",
        "2023-10-29 02:30",
        "2023-12-31 12:00",
        "2024-01-01",
        "2024-02-29 09:15",
        "2024-08-14 12:00",
        "2024-09-01",
    )
]
_DELAYS = [timedelta(hours=hours) for hours in (-240, -24, -12, 0, 12, 24, 47, 720)]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all ten source tables, with unique, non-null keys where the source guarantees them."""
    rng = random.Random(seed)
    choice = rng.choice
    product_ids = [*range(-1, 11), _OUTLIER_ID]
    employee_ids = [*range(-1, 24), _OUTLIER_ID]
    order_ids = [*range(-2, 260), _OUTLIER_ID]

    def maybe_edge_case(default: object, *edge_cases: object) -> object:
        return choice(edge_cases) if rng.random() < 0.08 else default

    def make_text_fields(table_name: str) -> dict:
        columns = [
            column.name
            for column in TABLE_SCHEMAS[table_name]
            if column.dataType == TEXT
        ]
        values = {column: choice(["a", "A ", "", None]) for column in columns}
        return {**values, **maybe_edge_case({}, {choice(columns): "é\n'" * 21})}

    def make_name() -> str | None:
        return maybe_edge_case(choice(_NAMES), *_LONG_NAMES)

    def make_customer(customer_id: str) -> dict:
        return make_text_fields("customers") | {
            "CustomerID": customer_id,
            "CompanyName": make_name(),
            "Country": choice(_COUNTRIES),
            "Phone": choice(_PHONES),
        }

    def make_product(product_id: int) -> dict:
        stock_levels = [0, 5, -3, 32767, None]
        return make_text_fields("products") | {
            "ProductID": product_id,
            "ProductName": make_name(),
            "SupplierID": choice([1, 2, 3, 99, None]),
            "CategoryID": choice([1, 2, 3, 4, 99, None]),
            "UnitPrice": choice(_PRICES),
            "UnitsInStock": choice(stock_levels),
            "UnitsOnOrder": choice(stock_levels),
            "ReorderLevel": choice(stock_levels),
            "Discontinued": choice([True, False, None]),
        }

    def make_employee(employee_id: int) -> dict:
        manager_id = choice(
            [
                employee_id - 1,
                employee_id - 1,
                choice(employee_ids),
                maybe_edge_case(None, employee_id, 999),
            ]
        )
        dates = {
            "BirthDate": maybe_edge_case(choice(_TIMESTAMPS), None),
            "HireDate": choice(_TIMESTAMPS),
        }
        return make_text_fields("employees") | {
            "EmployeeID": employee_id,
            "ReportsTo": manager_id,
            **dates,
        }

    def make_order(order_id: int) -> dict:
        order_date = choice(_TIMESTAMPS)
        required_date = order_date + choice(_DELAYS)
        return {
            "OrderID": order_id,
            "CustomerID": maybe_edge_case(choice(_CODES), None, "bb", "NEW"),
            "EmployeeID": maybe_edge_case(choice(employee_ids), None, 999),
            "OrderDate": maybe_edge_case(order_date, None),
            "RequiredDate": maybe_edge_case(required_date, None),
            "ShippedDate": choice(
                [required_date + choice(_DELAYS), required_date + choice(_DELAYS), None]
            ),
            "ShipVia": maybe_edge_case(choice([1, 2, 3]), None, 99),
            "Freight": choice(_FREIGHTS),
        }

    def make_order_line() -> dict:
        return {
            "OrderID": choice(order_ids),
            "ProductID": maybe_edge_case(choice(product_ids[: choice([4, 13])]), 99),
            "UnitPrice": maybe_edge_case(choice(_PRICES), "20", "20", _MAX_PRICE),
            "Quantity": choice(_QUANTITIES),
            "Discount": maybe_edge_case(choice(_DISCOUNTS), *_EDGE_CASE_DISCOUNTS),
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(all_rows, len(all_rows))

    def make_change_log(key_column: str, rows: list[dict]) -> list[dict]:
        changes = []
        for change_id, row in enumerate(add_duplicates(rows)):
            operation = choice("IUUD")
            values = {key_column: row[key_column]} if operation == "D" else row
            changes.append(
                make_change(change_id, choice(_TIMESTAMPS), operation, values)
            )
        return add_duplicates(changes)

    return {
        "customers": [make_customer(key) for key in [*_CODES, "IDLE"]],
        "products": [make_product(key) for key in [*product_ids, 50]],
        "categories": [
            {"CategoryID": key, "CategoryName": make_name()} for key in range(1, 6)
        ],
        "suppliers": [
            {"SupplierID": key, "CompanyName": make_name()} for key in range(1, 5)
        ],
        "employees": [make_employee(key) for key in employee_ids],
        "shippers": [
            make_text_fields("shippers") | {"ShipperID": key} for key in range(1, 5)
        ],
        "order_headers": [make_order(key) for key in order_ids if rng.random() < 0.9],
        "order_details": add_duplicates([make_order_line() for _ in range(1600)]),
        "customer_updates": make_change_log(
            "CustomerID",
            [
                make_customer(choice([*_CODES[2:], "NEW", "bb", "N2"]))
                for _ in range(60)
            ],
        ),
        "order_updates": make_change_log(
            "OrderID", [make_order(choice(order_ids)) for _ in range(200)]
        ),
    }
