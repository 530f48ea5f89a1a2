"""Rename tables and columns using the two manually maintained name dictionaries."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from curul.functions.parsing import parse_number
from curul.functions.text import slugify
from curul.operators.constraints import Key, Unique, ValidationError
from curul.operators.joins import union_by_name
from curul.operators.renaming import TableRename, apply_renames, plan_renames
from curul.plans.candidates.declarations import entry_id
from curul.plans.candidates.members import (
    candidate_slug,
    get_elected_members,
    filter_to_members,
)
from curul.plans.naming import to_published_names, to_working_names
from curul.plans.validation import validate
from curul.sources.literals import create_local_dataframe
from curul.sources.raw import RawData
from curul.sources.scratch import materialize
from curul.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

CATALOG_SCHEMA = """old_table string, old_column string, new_table string, new_column string, renamed boolean,
    conflict boolean, stored_table string, stored_column string, place int"""
REPORTS = ("column_catalog", "finish_checks")


def plan_dictionary_renames(
    raw: RawData, tables: Mapping[str, DataFrame], strict: bool
) -> dict[str, TableRename]:
    """Plan the renames and report table and column name collisions before any rename is applied.

    Colliding tables and columns keep their original names. In strict mode, a collision raises ``ValidationError``.
    """
    renames = plan_renames(
        tables,
        raw.sheets.dictionary("table_names"),
        raw.sheets.dictionary("column_names"),
        REPORTS,
    )
    collisions = [
        name
        for name, rename in renames.items()
        if rename.stored_name != rename.new_name
    ]
    collisions += [
        f"{name}.{old}"
        for name, rename in renames.items()
        for old, stored in rename.stored_columns.items()
        if old in rename.conflicts or stored != rename.columns[old]
    ]
    if collisions and strict:
        raise ValidationError(
            f"the dictionaries give these the same name as another: {collisions}"
        )
    if collisions:
        logger.warning(
            "not renaming these, which would get the same name as another: %s",
            collisions,
        )
    return renames


def rename_by_dictionary(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Publish the raw tables under their dictionary names, and return the old and new name of every column.

    The published ``column_catalog`` also records the stored table and column names, which differ after a collision.
    """
    raw = RawData(spark, source)
    tables = {name: raw[name] for name in raw if name != "hoja_fila"}
    renames = plan_dictionary_renames(raw, tables, strict)
    catalog_rows = sorted(
        (
            name,
            old,
            plan.new_name,
            new,
            old != new,
            old in plan.conflicts,
            plan.stored_name,
            plan.stored_columns[old],
        )
        for name, plan in renames.items()
        for old, new in plan.columns.items()
    )
    catalog = create_local_dataframe(
        spark,
        [(*row, index) for index, row in enumerate(catalog_rows, 1)],
        CATALOG_SCHEMA,
    )
    published = Warehouse(spark, target).publish(
        {**apply_renames(tables, renames), "column_catalog": catalog}
    )
    return published["column_catalog"].drop("stored_table", "stored_column")


def static_finish(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Publish members, districts and CV entries with dictionary names, slugs and row IDs, and return their keys."""
    raw = RawData(spark, source)
    members = materialize(get_elected_members(raw))
    entries = filter_to_members(raw["declaracion"], members).distinct()
    districts = raw.sheets.locations().withColumn("ubigeo", parse_number("ubigeo"))
    tables = {
        "candidato": members.withColumn("slug", candidate_slug()),
        "location": districts.withColumn("slug", slugify("location_name")),
        "declaracion": entries.withColumn("row_id", entry_id(entries)),
    }
    renames = plan_dictionary_renames(raw, tables, strict)
    with Warehouse(spark, target).draft() as draft:
        renamed_tables = {
            name: to_published_names(table, renames[name].targets)
            for name, table in tables.items()
        }
        for name, table in renamed_tables.items():
            draft.write(renames[name].stored_name, table)
        row_id_key = Key(
            renames["declaracion"].stored_name,
            renamed_tables["declaracion"].columns[-1],
        )
        validate(draft, "finish_checks", [Unique(row_id_key)], strict=True)

    def select_keys(name: str, owner_col: str, key: str) -> DataFrame:
        return to_working_names(draft[renames[name].stored_name]).select(
            lit(name).alias("source"),
            lit(renames[name].new_name).alias("table_name"),
            col(owner_col).alias("owner_id"),
            key,
        )

    return union_by_name(
        [
            select_keys("candidato", "hoja_vida_id", "slug"),
            select_keys("location", "ubigeo", "slug"),
            select_keys("declaracion", "hoja_vida_id", "row_id"),
        ]
    )
