"""Merges of a batch into a keyed table, expressed as joins.

Each function returns the new table as a DataFrame; writing it to a fresh
folder and switching readers over (see ``sediment.streaming.snapshots``) makes
the replacement all-or-nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.column import Column

from sediment.functions.columns import change_type_rank
from sediment.operators.latest import latest_per_key


class DuplicateSourceKeyError(ValueError):
    """A merge source holds the same non-NULL key more than once."""


def reject_repeated_keys(source: DataFrame, key: str) -> None:
    """Fail when a non-NULL key occurs twice in ``source`` (a merge must not
    update one target row from two source rows).  Only a yes/no reaches the
    driver."""
    repeated = (source.where(F.col(key).isNotNull()).groupBy(key).count()
                      .where(F.col("count") > 1).limit(1))
    if not repeated.isEmpty():
        raise DuplicateSourceKeyError(f"merge source repeats non-NULL {key} values")


def upsert(target: DataFrame, source: DataFrame, key: str,
           matched_col: str | None = "matched", check_keys: bool = True) -> DataFrame:
    """``MERGE INTO target USING source ON t.key = s.key WHEN MATCHED THEN
    UPDATE SET * WHEN NOT MATCHED THEN INSERT *``.

    Plain equality: a NULL key never matches, so every NULL-key source row is
    inserted.  Matched rows are overwritten even when nothing changed.
    Target rows with no source row stay as they are.  ``check_keys=False``
    skips the repeated-key check for sources unique by construction (a
    deduplicated stream).
    """
    if check_keys:
        reject_repeated_keys(source, key)
    source_keys = source.where(F.col(key).isNotNull()).select(key).distinct()
    kept = target.join(source_keys, key, "left_anti")
    target_keys = (target.where(F.col(key).isNotNull()).select(key).distinct()
                         .withColumn("_hit", F.lit(True)))
    incoming = source.join(target_keys, key, "left")
    cols = [c for c in target.columns]
    if matched_col:
        kept = kept.withColumn(matched_col, F.lit(False))
        incoming = incoming.withColumn(matched_col, F.coalesce(F.col("_hit"), F.lit(False)))
        cols.append(matched_col)
    return kept.select(*cols).unionByName(incoming.select(*cols))


def upsert_columns(target: DataFrame, source: DataFrame, key: str,
                   assign: list[str], stamp_col: str, stamp: int) -> DataFrame:
    """Update only ``assign`` columns of matched rows from the source, insert
    unmatched source rows, and stamp ``stamp`` on every row the batch
    touched.  Untouched target rows keep their own stamp."""
    cols = [c for c in target.columns if c != stamp_col]
    t = target.withColumn("_t", F.lit(True)).alias("t")
    s = source.withColumn("_s", F.lit(True)).alias("s")
    joined = t.join(s, F.col(f"t.{key}") == F.col(f"s.{key}"), "full")
    in_t, in_s = F.col("t._t").isNotNull(), F.col("s._s").isNotNull()
    out = []
    for c in cols:
        if c == key:
            out.append(F.coalesce(F.col(f"t.{c}"), F.col(f"s.{c}")).alias(c))
        elif c in assign:
            out.append(F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    out.append(F.when(in_s, F.lit(stamp)).otherwise(F.col(f"t.{stamp_col}"))
                .cast("bigint").alias(stamp_col))
    return joined.select(*out)


def soft_delete_merge(target: DataFrame, source: DataFrame, key: str,
                      columns: list[str], now: Column, op_col: str = "op",
                      flag_col: str = "isDelete", end_col: str = "end_date",
                      updated_col: str = "updated_at") -> DataFrame:
    """Merge a batch whose rows may flag a deletion.

    Matched and flagged: the row is marked deleted (``flag='Y'``) with
    ``end = updated = now``; other columns keep their values.  Matched
    otherwise: ``columns`` take the source values and ``updated = now``.
    Unmatched source rows are inserted unless flagged; unmatched flagged
    rows are ignored.  The delete clause is tested before the update clause.
    """
    t = target.withColumn("_t", F.lit(True)).alias("t")
    s = source.withColumn("_s", F.lit(True)).alias("s")
    joined = t.join(s, F.col(f"t.{key}") == F.col(f"s.{key}"), "full")
    in_t, in_s = F.col("t._t").isNotNull(), F.col("s._s").isNotNull()
    is_delete = F.coalesce(F.col(f"s.{op_col}") == "delete", F.lit(False))
    deleted = in_t & in_s & is_delete
    updated = in_t & in_s & ~is_delete
    inserted = ~in_t & in_s & ~is_delete
    out = [F.coalesce(F.col(f"t.{key}"), F.col(f"s.{key}")).alias(key)]
    for c in columns:
        if c == key:
            continue
        out.append(F.when(updated | inserted, F.col(f"s.{c}"))
                    .otherwise(F.col(f"t.{c}")).alias(c))
    out += [
        F.when(deleted, F.lit("Y")).when(inserted, F.lit("N"))
         .otherwise(F.col(f"t.{flag_col}")).alias(flag_col),
        F.when(deleted, now).when(inserted, F.lit(None).cast("timestamp_ntz"))
         .otherwise(F.col(f"t.{end_col}")).alias(end_col),
        F.when(deleted | updated, now).when(inserted, F.lit(None).cast("timestamp_ntz"))
         .otherwise(F.col(f"t.{updated_col}")).alias(updated_col),
    ]
    return joined.where(in_t | inserted).select(*out)


def change_order() -> list[Column]:
    """Order in which changes to one key are applied: version, then ingestion
    time, then source file, then change type (insert < update_postimage <
    delete)."""
    return [F.col("_commit_version"), F.col("ingestion_time"), F.col("source_file"),
            change_type_rank("_change_type")]


def changes_as_state(changes: DataFrame, person_columns: list[str],
                     order: list[Column] | None = None) -> DataFrame:
    """Shape change-feed rows like silver state rows: person columns, the
    provenance silver exposes, the hidden ordering columns ``_o0..`` and the
    tombstone flag.  NULL keys and pre-images never reach silver."""
    order = order if order is not None else change_order()
    return (changes.where(F.col("id").isNotNull()
                          & (F.col("_change_type") != "update_preimage"))
                   .select(*person_columns,
                           F.col("_commit_version").cast("bigint").alias("bronze_version"),
                           F.col("_change_type").alias("change_type"),
                           F.col("_commit_timestamp").alias("commit_timestamp"),
                           *[o.alias(f"_o{i}") for i, o in enumerate(order)],
                           (F.col("_change_type") == "delete").alias("_deleted")))


def apply_changes(state: DataFrame | None, changes: DataFrame,
                  person_columns: list[str], order: list[Column] | None = None,
                  buckets: int | None = None) -> DataFrame:
    """New silver state after applying a batch of change-feed rows.

    ``state`` holds one row per key, deleted keys included as tombstones
    (``_deleted``) with the ordering values of their last change, so an
    older change replayed later can never revive a deleted key, while a
    later non-delete does.

    The batch is first reduced to one winner per key (a partially aggregated
    ``max`` over ``order``), then full-outer-joined to the state on the key;
    the incoming row replaces the stored one only when its ordering tuple is
    greater.  When the state is stored bucketed on the key into ``buckets``
    buckets, the winners are hash-partitioned the same way, so the join
    shuffles only the batch and reads the state in place.  Applying the same
    batch twice, or the versions in any split into batches, gives the same
    state.
    """
    incoming = changes_as_state(changes, person_columns, order)
    cols = incoming.columns
    order_cols = [c for c in cols if c.startswith("_o")]
    payload = [c for c in cols if c != "id"]
    winners = latest_per_key(incoming, ["id"], order_cols, columns=payload).select(*cols)
    if state is None:
        return winners
    if buckets:
        winners = winners.repartition(buckets, "id")
    stored, new = state.select(*cols).alias("s"), winners.alias("w")
    joined = stored.join(new, F.col("s.id") == F.col("w.id"), "full")

    def rank(alias: str) -> Column:
        return F.struct(*[F.col(f"{alias}.{c}") for c in order_cols],
                        F.struct(*[F.col(f"{alias}.{c}") for c in payload]))

    take_new = F.col("s.id").isNull() | (F.col("w.id").isNotNull() & (rank("w") > rank("s")))
    return joined.select(*[F.when(take_new, F.col(f"w.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
                           for c in cols])


def visible(state: DataFrame) -> DataFrame:
    """Silver as readers see it: live keys only, without the hidden columns."""
    hidden = [c for c in state.columns if c.startswith("_o") or c == "_deleted"]
    return state.where(~F.col("_deleted")).drop(*hidden)
