"""Spark-native batch analytics for retail invoice-line sales.

The package refines landed invoice lines through bronze, silver and gold
layers and reports revenue, invoices and volume from them.  Sub-packages:

* :mod:`ledgerlake.functions` - column expressions (casts, rounding, periods)
* :mod:`ledgerlake.sources` - schemas, table readers and the paged API source
* :mod:`ledgerlake.operators` - transforms, reports and data-quality checks
* :mod:`ledgerlake.plans` - layer builders, storage and refresh runs
* :mod:`ledgerlake.streaming` - continuous landing and upserts
* :mod:`ledgerlake.jobs` - ready-to-run jobs over a folder of landed tables
"""

__version__ = "0.1.0"
