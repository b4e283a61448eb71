"""ledgerline: a Spark-native batch and streaming engine for spreadsheet sales data.

Spreadsheet tabs and database tables land in a raw layer, are cleaned and
typed into a silver layer, and are joined into sales indicators (best-selling
product, top customer, strongest month) that are published to Parquet and to
a SQL table over JDBC.  Every step is a plain DataFrame or Column function on
Spark's public API, so Catalyst plans the whole job and the work runs on the
executors.
"""

__version__ = "0.1.0"
