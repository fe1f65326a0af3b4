"""Compare the records of API extracts with the lines that were landed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.plans.layers import typed_sales
from ledgerlake.sources.schemas import BRONZE_COLUMNS, SILVER_COLUMNS


def reconcile(extracted: DataFrame, landed: DataFrame) -> DataFrame:
    """Extracted lines that were never landed or have other values there.

    Both tables have the bronze columns and one row for each line number; ``extracted``
    also has request_id.  Values are compared as silver types them."""
    ours = typed_sales(landed.select(BRONZE_COLUMNS)).withColumn("_landed", F.lit(True))
    ours = ours.select("invoice_line_no", *[F.col(c).alias(f"_{c}") for c in SILVER_COLUMNS[1:]], "_landed")
    both = typed_sales(extracted, keep=["request_id"]).where("invoice_line_no is not null").join(ours, "invoice_line_no", "left")
    other = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_{c}")), F.lit(c)) for c in SILVER_COLUMNS[1:]]), lambda c: c.isNotNull()
    )
    missing = F.col("_landed").isNull()
    return both.select(
        "invoice_line_no", "request_id", F.when(missing, "missing").otherwise("differs").alias("outcome"),
        F.when(~missing, other).alias("differing_fields"),
    ).where("outcome = 'missing' or size(differing_fields) > 0")
