"""wardwatch: urban incident analytics on Apache Spark.

News reports already labelled as incidents land as raw JSON per feed (bronze).
The library audits, cleanses and deduplicates them into a keyed silver layer,
derives a gold star schema, a map-ready hotspot table and an hourly security
index per district, and serves the dashboard and API selections on top.

Every operator is a function from DataFrames to DataFrames built from Spark
built-ins, so Catalyst plans, prunes and pushes filters down as usual.
"""

from wardwatch.session import configure_session, scratch_root

__all__ = ["configure_session", "scratch_root"]
