"""The star schema: four dimensions and the sales fact table.

Downstream consumers depend on the table names, column names, column widths and French default
values.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.dates import date_key, days_late, timestamp_ntz_literal
from tallystar.functions.money import MONEY_TYPE, freight_tax, is_finite, net_amount
from tallystar.operators.frames import build_schema
from tallystar.sources import SourceTables
from tallystar.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    BOOLEAN,
    INT,
    SMALLINT,
    TEXT,
    TIMESTAMP,
)
from tallystar.warehouse.rules import (
    ValidationRule,
    require_finite,
    require_not_null,
    widths,
)
from tallystar.warehouse.spec import TableSpec

# Defaults that replace null values in the warehouse.
DEFAULT_REGION = "Non spécifié"
DEFAULT_FAX = "Non disponible"
DEFAULT_SUPPLIER = "Fournisseur inconnu"
DEFAULT_CATEGORY = "Catégorie non définie"
NO_MANAGER_ID = -1

# The values of SourceSystem: one for customers and one for all other tables.
CUSTOMER_SOURCE_SYSTEM = "Python_ETL"
SOURCE_SYSTEM = "Python_ETL_v1.0"

_ADDRESS_FIELDS = {
    "Address": TEXT,
    "City": TEXT,
    "Region": TEXT,
    "PostalCode": TEXT,
    "Country": TEXT,
}
_ADDRESS_WIDTHS = {
    "Address": 60,
    "City": 15,
    "Region": 15,
    "PostalCode": 10,
    "Country": 15,
}
_AUDIT_FIELDS = {"DateDebut": DATE, "Actif": BOOLEAN, "SourceSystem": TEXT}


def line_is_complete() -> Column:
    """Return a predicate that is true when a line has a quantity, a price and a finite discount."""
    has_quantity_and_price = (
        F.col("Quantity").isNotNull() & F.col("UnitPrice").isNotNull()
    )
    return has_quantity_and_price & is_finite(F.col("Discount"))


def line_amount() -> Column:
    """Compute an order line's net amount from the price charged, not the list price."""
    return net_amount(F.col("Quantity"), F.col("UnitPrice"), F.col("Discount"))


def build_fact_candidates(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join order lines to their headers and add the net amount. Orphan lines are dropped."""
    return lines.join(headers, "OrderID").withColumn(
        "MontantVente", line_amount().try_cast(MONEY_TYPE)
    )


def _build_product_candidates(tables: SourceTables) -> DataFrame:
    suppliers = tables.suppliers.withColumnRenamed("CompanyName", "SupplierName")
    products_with_category = tables.products.join(
        tables.categories, "CategoryID", "left"
    )
    return products_with_category.join(suppliers, "SupplierID", "left")


def _fact_measures(load_time: datetime) -> dict[str, Column]:
    return {
        "TempsID": date_key("OrderDate"),
        "ShipperID": F.col("ShipVia"),
        "Quantite": F.col("Quantity"),
        "PrixUnitaire": F.col("UnitPrice"),
        "Remise": F.col("Discount"),
        "FraisTransport": F.col("Freight"),
        "TaxeTransport": freight_tax(F.col("Freight")),
        "EstLivree": F.col("ShippedDate").isNotNull(),
        "DelaiLivraison": F.coalesce(days_late(), F.lit(0)),
        "DateChargement": timestamp_ntz_literal(load_time),
    }


DIM_CUSTOMER = TableSpec(
    name="Dim_Client",
    schema=build_schema(
        ClientID=BIGINT,
        CustomerID=TEXT,
        CompanyName=TEXT,
        ContactName=TEXT,
        ContactTitle=TEXT,
        **_ADDRESS_FIELDS,
        Phone=TEXT,
        Fax=TEXT,
        **_AUDIT_FIELDS,
    ),
    natural_key=["CustomerID"],
    extract=lambda tables: tables.customers,
    rules=widths(
        CustomerID=5,
        CompanyName=40,
        ContactName=30,
        ContactTitle=30,
        **_ADDRESS_WIDTHS,
        Phone=24,
        Fax=24,
    ),
    source_system=CUSTOMER_SOURCE_SYSTEM,
    defaults={"Region": DEFAULT_REGION, "Fax": DEFAULT_FAX},
)

DIM_PRODUCT = TableSpec(
    name="Dim_Produit",
    schema=build_schema(
        ProduitID=BIGINT,
        ProductID=BIGINT,
        ProductName=TEXT,
        SupplierID=BIGINT,
        SupplierName=TEXT,
        CategoryID=BIGINT,
        CategoryName=TEXT,
        QuantityPerUnit=TEXT,
        UnitPrice=MONEY_TYPE,
        UnitsInStock=SMALLINT,
        UnitsOnOrder=SMALLINT,
        ReorderLevel=SMALLINT,
        Discontinued=BOOLEAN,
        **_AUDIT_FIELDS,
    ),
    natural_key=["ProductID"],
    extract=_build_product_candidates,
    rules=[
        *require_not_null("ProductID", "UnitPrice"),
        *widths(ProductName=40, SupplierName=40, CategoryName=40, QuantityPerUnit=20),
    ],
    source_system=SOURCE_SYSTEM,
    defaults={
        "SupplierName": DEFAULT_SUPPLIER,
        "CategoryName": DEFAULT_CATEGORY,
        "UnitsInStock": 0,
        "UnitsOnOrder": 0,
        "ReorderLevel": 0,
        "Discontinued": False,
    },
    keeps_null=["QuantityPerUnit"],
)

DIM_EMPLOYEE = TableSpec(
    name="Dim_Employe",
    schema=build_schema(
        EmployeID=BIGINT,
        EmployeeID=BIGINT,
        LastName=TEXT,
        FirstName=TEXT,
        Title=TEXT,
        TitleOfCourtesy=TEXT,
        BirthDate=DATE,
        HireDate=DATE,
        **_ADDRESS_FIELDS,
        HomePhone=TEXT,
        Extension=TEXT,
        ReportsTo=BIGINT,
        **_AUDIT_FIELDS,
    ),
    natural_key=["EmployeeID"],
    extract=lambda tables: tables.employees,
    rules=[
        *require_not_null("EmployeeID"),
        *widths(LastName=20, FirstName=10, Title=30, TitleOfCourtesy=25),
        *widths(**_ADDRESS_WIDTHS, HomePhone=24, Extension=4),
    ],
    source_system=SOURCE_SYSTEM,
    defaults={"Region": DEFAULT_REGION, "ReportsTo": NO_MANAGER_ID},
)

DIM_SHIPPER = TableSpec(
    name="Dim_Transporteur",
    schema=build_schema(
        TransporteurID=BIGINT,
        ShipperID=BIGINT,
        CompanyName=TEXT,
        Phone=TEXT,
        **_AUDIT_FIELDS,
    ),
    natural_key=["ShipperID"],
    extract=lambda tables: tables.shippers,
    rules=[*require_not_null("ShipperID"), *widths(CompanyName=40, Phone=24)],
    source_system=SOURCE_SYSTEM,
)

# Header columns that must be non-null for an order's lines to count as sales.
REQUIRED_ORDER_COLUMNS = ("EmployeeID", "ShipVia", "OrderDate", "Freight")

# Freight and its tax are non-additive at this grain: every line repeats the full order amount.
FACT_SALES = TableSpec(
    name="Fact_Ventes",
    schema=build_schema(
        VenteID=BIGINT,
        CustomerID=TEXT,
        ProductID=BIGINT,
        TempsID=INT,
        EmployeeID=BIGINT,
        ShipperID=BIGINT,
        Quantite=SMALLINT,
        PrixUnitaire=MONEY_TYPE,
        Remise=DOUBLE,
        MontantVente=MONEY_TYPE,
        FraisTransport=MONEY_TYPE,
        TaxeTransport=MONEY_TYPE,
        EstLivree=BOOLEAN,
        DelaiLivraison=INT,
        OrderID=BIGINT,
        DateChargement=TIMESTAMP,
        SourceSystem=TEXT,
    ),
    natural_key=["OrderID", "ProductID"],
    extract=lambda tables: build_fact_candidates(
        tables.order_details, tables.order_headers
    ),
    rules=[
        *require_not_null(
            "ProductID", "Quantity", "UnitPrice", *REQUIRED_ORDER_COLUMNS
        ),
        require_finite("Discount"),
        *widths(CustomerID=5),
        ValidationRule(
            "MontantVente",
            "out_of_range",
            lambda amount: line_is_complete() & amount.isNull(),
        ),
    ],
    source_system=SOURCE_SYSTEM,
    derive=_fact_measures,
    sorted_keys=False,
)

DIMENSIONS = (DIM_CUSTOMER, DIM_PRODUCT, DIM_EMPLOYEE, DIM_SHIPPER)
STAR_SCHEMA = (*DIMENSIONS, FACT_SALES)

# Tables required by the sales report.
REPORT_TABLES = (DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES)
