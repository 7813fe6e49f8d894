"""sediment: incremental people ETL and SQL analytics on stock PySpark.

Monthly landing folders of Parquet files flow into an append-only bronze
change table (lineage, schema evolution, quarantine) and from there into a
keyed silver snapshot.  Around the pipeline sit DataFrame operators for
change history and retention, merges and DML, table-wide key checks,
partition layouts and analytic queries (joins, rankings, running totals,
pivots, hierarchies, gaps and runs).

Every operator is a function from DataFrames to a DataFrame built from
built-in Spark expressions, so Catalyst can push filters into the Parquet
scan, prune columns and choose the join strategy.
"""

from sediment.session import build_session, scratch_root

__all__ = ["build_session", "scratch_root"]
