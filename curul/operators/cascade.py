"""Cascading deletes and key updates along declared foreign keys."""

from collections.abc import Mapping, Sequence
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from curul.operators.constraints import ForeignKey, Key
from curul.operators.joins import recode, with_match_flag


def mark_deleted(
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey],
    table: str,
    condition: Column,
) -> dict[str, DataFrame]:
    """Flag rows of ``table`` that match ``condition`` as ``deleted`` and propagate the flag like ``ON DELETE CASCADE``.

    A child row is flagged if its key matches any deleted parent row. Rows with null keys and existing orphans are
    retained. Cyclic foreign keys raise :class:`graphlib.CycleError`.
    """
    sorter = TopologicalSorter()
    for fk in foreign_keys:
        sorter.add(fk.child.table, fk.parent.table)
    marked = {
        table: tables[table].withColumn("deleted", coalesce(condition, lit(False)))
    }
    for name in sorter.static_order():
        for fk in foreign_keys:
            if fk.child.table != name or fk.parent.table not in marked:
                continue
            deleted_keys = (
                marked[fk.parent.table].filter("deleted").select(*fk.parent.values)
            )
            child_df = (
                marked[name]
                if name in marked
                else tables[name].withColumn("deleted", lit(False))
            )
            child_df = with_match_flag(
                child_df, fk.child.values, deleted_keys, "_orphaned"
            )
            marked[name] = child_df.withColumn(
                "deleted", col("deleted") | col("_orphaned")
            ).drop("_orphaned")
    return marked


def change_keys(
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey],
    key: Key,
    key_mapping: DataFrame,
) -> dict[str, DataFrame]:
    """Apply an (old, new) mapping to a single-column key and all columns that reference it, like ``ON UPDATE CASCADE``.

    The mapping is applied once, not transitively. Returns only the tables that contain an affected column.
    """
    affected_keys = [key]
    for parent in affected_keys:
        affected_keys.extend(
            fk.child
            for fk in foreign_keys
            if fk.parent == parent and fk.child not in affected_keys
        )
    updated: dict[str, DataFrame] = {}
    for column in affected_keys:
        (name,), (value,) = column.names, column.values
        updated[column.table] = recode(
            updated.get(column.table, tables[column.table]), name, key_mapping, by=value
        )
    return updated
