"""A synthetic source dataset small enough to compute every expected result by hand."""

from tests.support.tables import table

EXAMPLE_TABLES = {
    "customers": table(
        "CustomerID CompanyName Region PostalCode Country Fax",
        ("C1", "Atelier Nord", None, "59000", "France", None),
        ("C2", "Baltic Traders Limited", "Riga", None, "Latvia", "555-02"),
        ("C3", "Casa Sul", None, "1000", None, None),
        ("C4", "Dormant", "Bayern", "80331", "Germany", "555-04"),
    ),
    "categories": table("CategoryID CategoryName", (1, "Boissons"), (2, "Épices")),
    "suppliers": table("SupplierID CompanyName", (1, "Source SA")),
    "products": table(
        "ProductID ProductName SupplierID CategoryID QuantityPerUnit UnitPrice UnitsInStock",
        (10, "Thé", 1, 1, "10 boxes", 10, 5),
        (20, "Poivre", 9, 2, None, 20, None),
        (30, "Mystère", None, None, "1 bag", 5, 0),
    ),
    "employees": table(
        "EmployeeID LastName HireDate Region ReportsTo",
        (1, "Martin", "2020-03-01 09:30", None, None),
        (2, "Okafor", "2021-06-15", "WA", 1),
    ),
    "shippers": table(
        "ShipperID CompanyName Phone", (1, "Rapide", "555-10"), (2, "Lent", None)
    ),
    "order_headers": table(
        "OrderID CustomerID EmployeeID OrderDate RequiredDate ShippedDate ShipVia Freight",
        (100, "C1", 1, "2023-12-31", "2024-01-10", "2024-01-05", 1, "499.99"),
        (101, "C2", 2, "2024-02-29", "2024-03-10", "2024-03-13", 2, 500),
        (102, "C3", 1, "2024-01-05", "2024-01-20", None, 1, 800),
        (103, "ZZ", 1, "2024-01-06", "2024-01-10 18:00", "2024-01-10 06:00", 1, 10),
        (104, "C1", 2, "2024-02-01", None, "2024-02-03", 2, 0),
        (105, "C1", 2, "2024-03-01", "2024-03-29", None, 2, 5),
    ),
    "order_details": table(
        "OrderID ProductID UnitPrice Quantity Discount",
        (100, 10, 10, 10, 0.0),
        (100, 20, 20, 5, 0.15),
        (101, 10, 10, 20, 0.25),
        (101, 30, 5, 10, 0.0),
        (102, 20, "0.0125", 1, 0.1),
        (103, 10, 10, 1, 0.0),
        (104, 10, "7.5", 2, 0.0),
        (999, 10, 10, 1, 0.0),
    ),
}
