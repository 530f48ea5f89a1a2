"""Corrections to the raw candidate tables: patches, cascading deletes and merging of duplicate CVs."""

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from curul.functions.parsing import parse_number
from curul.operators.cascade import change_keys, mark_deleted
from curul.operators.constraints import Tables, ValidationError, check_foreign_keys
from curul.operators.joins import lookup, union_by_name, with_match_flag
from curul.plans.candidates.members import get_manual_patches, apply_patches
from curul.plans.quality.rules import CANDIDATE_RELATIONS, CV_ID, with_locations
from curul.plans.snapshots.inventory import row_counts
from curul.sources.raw import RawData
from curul.sources.scratch import materialize
from curul.sources.warehouse import Warehouse

CV_RELATIONS = [
    relation for relation in CANDIDATE_RELATIONS if relation.parent == CV_ID
]


def candidate_patch_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the candidates with manual patches applied, and write unmatched patches to ``unmatched_patch``."""
    raw = RawData(spark, source)
    candidates = raw["candidato"]
    patches = get_manual_patches(raw)
    flagged_patches = with_match_flag(
        patches,
        parse_number("id_dni"),
        candidates.select(parse_number("id_dni")),
        "matched",
    )
    unmatched = flagged_patches.filter("not matched").drop("matched")
    tables = {
        "candidato": apply_patches(candidates, patches),
        "unmatched_patch": unmatched,
    }
    published = Warehouse(spark, target).publish(tables)
    return published["candidato"].select(
        "hoja_vida_id", "id_dni", "id_nombres", "id_sexo", "patched"
    )


def cascade_delete(
    spark: SparkSession, source: str, target: str | None = None, district: str = "LIMA"
) -> DataFrame:
    """Delete a district and its dependent rows, publish the candidate tables, and count deleted rows per table."""
    tables = with_locations(RawData(spark, source))
    marked = mark_deleted(
        tables, CANDIDATE_RELATIONS, "location", col("location_name") == district
    )
    remaining = {
        name: df.filter("not deleted").drop("deleted") for name, df in marked.items()
    }
    published = Warehouse(spark, target).publish(remaining)
    counts = row_counts(tables, marked, "rows_before").join(
        row_counts(published, marked, "rows_after"), "table_name"
    )
    deleted_count = col("rows_before") - col("rows_after")
    return counts.select(
        "table_name", "rows_before", deleted_count.alias("deleted"), "rows_after"
    )


def build_cv_id_mapping(candidates: DataFrame) -> DataFrame:
    """Map each duplicate CV's ``old_id`` to ``new_id``, the smallest CV ID with the same national ID (DNI)."""
    cv_keys = candidates.select(
        parse_number("id_dni").alias("dni"), col("hoja_vida_id").alias("old_id")
    ).dropna()
    id_mapping = (
        lookup(cv_keys, "dni", cv_keys, "new_id")
        .groupBy("old_id")
        .agg(F.min("new_id").alias("new_id"))
    )
    return id_mapping.filter(col("new_id") != col("old_id"))


def publish_without_new_orphans(
    raw: RawData, updated_tables: Tables, warehouse: Warehouse
) -> None:
    """Publish the updated candidate tables atomically, or raise if CV foreign key violations would increase."""

    def count_orphans(tables: Tables) -> int:
        return (
            check_foreign_keys(tables, CV_RELATIONS).agg(F.sum("violations")).first()[0]
        )

    with warehouse.draft() as draft:
        for name, table in updated_tables.items():
            draft.write(name, table)
        before = count_orphans(raw)
        after = count_orphans(
            ChainMap({name: draft[name] for name in updated_tables}, raw)
        )
        if after > before:
            raise ValidationError(f"the change would orphan {after - before} rows")


def cascade_key_update(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge CVs that share a national ID, publish the candidate tables, and count the updated rows."""
    raw = RawData(spark, source)
    id_mapping = materialize(build_cv_id_mapping(raw["candidato"]))
    updated_tables = change_keys(raw, CV_RELATIONS, CV_ID, id_mapping)
    publish_without_new_orphans(raw, updated_tables, Warehouse(spark, target))
    ids = union_by_name(
        raw[name].select(lit(name), "hoja_vida_id").toDF("table_name", "old_id")
        for name in updated_tables
    )
    update_counts = (
        ids.groupBy("table_name", "old_id")
        .agg(count("*").alias("rows_updated"))
        .join(id_mapping, "old_id")
    )
    return update_counts.select("table_name", "old_id", "new_id", "rows_updated")
