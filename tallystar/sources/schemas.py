"""Declared schemas of the order database's tables and change logs."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tallystar.functions.money import MONEY_TYPE
from tallystar.operators.frames import build_schema

BIGINT = LongType()
INT = IntegerType()
SMALLINT = ShortType()
DOUBLE = DoubleType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

# Column metadata keys for the declared width and the primary key flag.
MAX_WIDTH = "max_width"
PRIMARY_KEY = "primary_key"

TABLE_SCHEMAS = {
    "customers": build_schema(
        CustomerID=TEXT,
        CompanyName=TEXT,
        ContactName=TEXT,
        ContactTitle=TEXT,
        Address=TEXT,
        City=TEXT,
        Region=TEXT,
        PostalCode=TEXT,
        Country=TEXT,
        Phone=TEXT,
        Fax=TEXT,
    ),
    "products": build_schema(
        ProductID=BIGINT,
        ProductName=TEXT,
        SupplierID=BIGINT,
        CategoryID=BIGINT,
        QuantityPerUnit=TEXT,
        UnitPrice=MONEY_TYPE,
        UnitsInStock=SMALLINT,
        UnitsOnOrder=SMALLINT,
        ReorderLevel=SMALLINT,
        Discontinued=BOOLEAN,
    ),
    "categories": build_schema(CategoryID=BIGINT, CategoryName=TEXT),
    "suppliers": build_schema(SupplierID=BIGINT, CompanyName=TEXT),
    "employees": build_schema(
        EmployeeID=BIGINT,
        LastName=TEXT,
        FirstName=TEXT,
        Title=TEXT,
        TitleOfCourtesy=TEXT,
        BirthDate=TIMESTAMP,
        HireDate=TIMESTAMP,
        Address=TEXT,
        City=TEXT,
        Region=TEXT,
        PostalCode=TEXT,
        Country=TEXT,
        HomePhone=TEXT,
        Extension=TEXT,
        ReportsTo=BIGINT,
    ),
    "shippers": build_schema(ShipperID=BIGINT, CompanyName=TEXT, Phone=TEXT),
    "order_headers": build_schema(
        OrderID=BIGINT,
        CustomerID=TEXT,
        EmployeeID=BIGINT,
        OrderDate=TIMESTAMP,
        RequiredDate=TIMESTAMP,
        ShippedDate=TIMESTAMP,
        ShipVia=BIGINT,
        Freight=MONEY_TYPE,
    ),
    "order_details": build_schema(
        OrderID=BIGINT,
        ProductID=BIGINT,
        UnitPrice=MONEY_TYPE,
        Quantity=SMALLINT,
        Discount=DOUBLE,
    ),
}

_CHANGE_METADATA_SCHEMA = build_schema(
    ChangeID=BIGINT, ChangedAt=TIMESTAMP, Operation=TEXT
)

CHANGE_LOG_SCHEMAS = {
    "customer_updates": StructType(
        [*_CHANGE_METADATA_SCHEMA, *TABLE_SCHEMAS["customers"]]
    ),
    "order_updates": StructType(
        [*_CHANGE_METADATA_SCHEMA, *TABLE_SCHEMAS["order_headers"]]
    ),
}

SOURCE_SCHEMAS = {**TABLE_SCHEMAS, **CHANGE_LOG_SCHEMAS}
