"""One row per key chosen by an ordering: latest record, winner of a change.

The choice is a single aggregate, ``max(struct(order..., row))``.  Spark runs
it as a partial aggregate on every map task before the shuffle, so a hot key
(a placeholder id holding a large share of the rows) collapses to one row per
task instead of landing whole in one reducer, as a per-key window would.
Struct comparison puts NULL below any value, which gives "NULL lowest"
tie-breaks for free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.column import Column


def latest_per_key(df: DataFrame, keys: list[str], order: list[str | Column],
                   columns: list[str] | None = None) -> DataFrame:
    """Keep, per ``keys``, the row whose ``order`` tuple is greatest.

    ``order`` entries are column names or expressions, compared left to right,
    NULL lowest.  Remaining ties fall to the greatest full row, so the choice
    is deterministic.  ``columns`` limits the carried columns (default: all).
    """
    carried = columns if columns is not None else [c for c in df.columns if c not in keys]
    order_fields = [
        (F.col(o) if isinstance(o, str) else o).alias(f"_o{i}")
        for i, o in enumerate(order)
    ]
    packed = F.struct(*order_fields, F.struct(*[F.col(c) for c in carried]).alias("_row"))
    return (df.groupBy(*keys)
              .agg(F.max(packed).alias("_win"))
              .select(*keys, *[F.col(f"_win._row.{c}").alias(c) for c in carried]))
