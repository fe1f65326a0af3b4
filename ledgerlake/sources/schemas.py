"""Schemas and column lists of the sales layers.

Raw and bronze data are text exactly as the source sends it; silver and gold
carry typed measures.  Every field is nullable because the source enforces
nothing.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twenty text fields of a landed invoice-line record, in table order.
RAW_SOURCE_COLUMNS = [
    "invoice_line_no", "date", "store", "name", "city", "zipcode", "county",
    "category", "category_name", "vendor_no", "vendor_name", "itemno", "im_desc",
    "pack", "bottle_volume_ml", "state_bottle_retail", "sale_bottles",
    "sale_dollars", "sale_liters", "sale_gallons",
]

# The twelve source fields kept in bronze, in table order.
BRONZE_COLUMNS = [
    "invoice_line_no", "date", "store", "city", "county", "category",
    "category_name", "itemno", "im_desc", "sale_bottles", "sale_dollars",
    "sale_liters",
]

# Identifier and label columns that silver requires to be non-null.
REQUIRED_COLUMNS = [
    "invoice_line_no", "store", "city", "county", "category", "category_name",
    "itemno", "im_desc",
]

# Measures that silver requires to be above zero after typing.
MEASURE_COLUMNS = ["sale_bottles", "sale_dollars", "sale_liters"]

# Silver columns in table order.
SILVER_COLUMNS = [
    "invoice_line_no", "sale_date", "store", "city", "county", "category",
    "category_name", "itemno", "im_desc", "sale_bottles", "sale_dollars",
    "sale_liters",
]

# Silver columns that gold keeps, before the region is attached.
GOLD_SALES_COLUMNS = [
    "invoice_line_no", "sale_date", "store", "city", "county", "category_name",
    "sale_bottles", "sale_dollars", "sale_liters",
]

GOLD_COLUMNS = GOLD_SALES_COLUMNS + ["Region"]


def text_schema(columns: list[str]) -> T.StructType:
    """A schema of nullable text columns."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


RAW_SCHEMA = T.StructType(
    text_schema(RAW_SOURCE_COLUMNS).fields
    + [T.StructField("fetched_at", T.TimestampType(), True)]
)

BRONZE_SCHEMA = text_schema(BRONZE_COLUMNS)

_SILVER_TYPES = {
    "sale_bottles": T.IntegerType(),
    "sale_dollars": T.DoubleType(),
    "sale_liters": T.DoubleType(),
}

SILVER_SCHEMA = T.StructType(
    [T.StructField(c, _SILVER_TYPES.get(c, T.StringType()), True) for c in SILVER_COLUMNS]
)

GOLD_SCHEMA = T.StructType(
    [T.StructField(c, _SILVER_TYPES.get(c, T.StringType()), True) for c in GOLD_COLUMNS]
)

REGIONS_SCHEMA = text_schema(["County", "Region"])

API_PAGES_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType(), True),
    T.StructField("request_id", T.LongType(), True),
    T.StructField("as_of", T.DateType(), True),
    T.StructField("page_no", T.IntegerType(), True),
    T.StructField("url", T.StringType(), True),
    T.StructField("next_url", T.StringType(), True),
    T.StructField("status", T.IntegerType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("body", T.StringType(), True),
])
