"""Items that are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.plans.storage import materialize

# An invoice line number: the invoice (INV- and ten digits), then three digits
# for the line.
LINE_NUMBER = r"^INV-[0-9]{13}$"
INVOICE_LENGTH = 14


def items_bought_together(silver: DataFrame) -> DataFrame:
    """Pairs of items found on one invoice: on how many invoices together, on how
    many each, and how much more often together than by chance (``lift``).

    Lines with another kind of number are left out.  Three digits number an
    invoice's lines, so one invoice gives a bounded number of pairs."""
    number = F.upper(F.trim("invoice_line_no"))
    lines = silver.filter(number.rlike(LINE_NUMBER)).select(F.substring(number, 1, INVOICE_LENGTH).alias("invoice"), "itemno")
    items = materialize(lines.distinct())
    invoices = items.select("invoice").distinct().count()
    a = items.select("invoice", F.col("itemno").alias("item_a"))
    b = items.select("invoice", F.col("itemno").alias("item_b"))
    pairs = a.join(b, "invoice").filter("item_a < item_b").groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("invoices_together"))
    each = items.groupBy("itemno").agg(F.count(F.lit(1)).alias("n"))
    counted = pairs.join(each.selectExpr("itemno item_a", "n invoices_a"), "item_a").join(
        each.selectExpr("itemno item_b", "n invoices_b"), "item_b"
    )
    lift = F.col("invoices_together") * F.lit(float(invoices)) / (F.col("invoices_a") * F.col("invoices_b"))
    return counted.select("item_a", "item_b", "invoices_together", "invoices_a", "invoices_b", lift.alias("lift"))
