"""SQL access to the stored layer tables.

Analysts write SQL against the layer tables by name.  Placeholders in the
text (``{bronze}``, ``{silver}``, ``{regions}``, ``{gold}``) are replaced by
the catalog names of the store's tables, so the same query runs against any
store's namespaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlake.plans.storage import (
    BRONZE,
    GOLD,
    GOLD_TABLE,
    REGIONS_TABLE,
    SALES_TABLE,
    SILVER,
    LayerStore,
)


def table_names(store: LayerStore) -> dict[str, str]:
    """Catalog names of the layer tables, keyed by placeholder."""
    return {
        "bronze": store.table_name(BRONZE, SALES_TABLE),
        "silver": store.table_name(SILVER, SALES_TABLE),
        "regions": store.table_name(SILVER, REGIONS_TABLE),
        "gold": store.table_name(GOLD, GOLD_TABLE),
    }


def run_sql(store: LayerStore, query: str) -> DataFrame:
    """Run SQL over the store's layer tables."""
    return store.spark.sql(query.format(**table_names(store)))
