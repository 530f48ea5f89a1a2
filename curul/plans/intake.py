"""Ingest the files delivered by scrapers and editors into the raw tables.

Each file is a DataFrame row, so Spark distributes files across tasks. Files are parsed into text records, matched to
their layouts in a single join, cast to the layout's types, and then accepted or rejected at the file level.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    format_string,
    get,
    isnotnull,
    length,
    lit,
    regexp_extract,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from curul.functions.parsing import parse_integer
from curul.operators.constraints import raise_on_violations
from curul.operators.joins import aggregate_by_key, union_by_name
from curul.plans.candidates.background import JUDGMENT_COLUMNS, REGISTRY_COLUMNS
from curul.plans.candidates.declarations import SECTION_TABLES
from curul.plans.plenary.roll_calls import ATTENDANCE, VOTE
from curul.plans.quality.deliveries import DELIVERED_TABLES
from curul.sources.csv_files import parse_csv_records
from curul.sources.literals import create_local_dataframe
from curul.sources.raw import SCHEMAS
from curul.sources.scratch import materialize
from curul.sources.sqlite_files import read_sqlite_records
from curul.sources.warehouse import Warehouse

DELIVERED_FILES_SCHEMA = (
    "archivo_id bigint, ruta string, contenido binary, recibido timestamp_ntz"
)
LAYOUT_SCHEMA = """layout string, part string, table_name string, width int,
    columns array<struct<name: string, type: string, position: int, constant: string>>"""

SHEET_PATH_PATTERN = r"\Ahojas/([^/]+)/([^/]+)\.csv\z"
AMOUNT_TYPE = "decimal(15,2)"

# Source table for each bill's array of grouped initiatives.
GROUPINGS_TABLE = "iniciativa_agrupada"
INTAKE_SCHEMAS = {
    **SCHEMAS,
    GROUPINGS_TABLE: "proyecto_ley_id string, iniciativa_agrupada string",
}


@dataclass(frozen=True)
class Layout:
    """Mapping from a ``part`` of a file to its target raw table, with ``constants`` added to each row.

    Database tables contain the raw table's columns, optionally ``renamed``. CSV layouts list their ``fields``.
    """

    file: str
    part: str
    table: str
    constants: Mapping[str, str] = field(default_factory=dict)
    renamed: Mapping[str, str] = field(default_factory=dict)
    fields: Sequence[str] = ()

    def supplied(self) -> Sequence[str]:
        """Return the raw column names that a record's cells map to, in order."""
        names = (column.name for column in _get_scalar_fields(self.table))
        return self.fields or [name for name in names if name not in self.constants]


ELECTIONS = ("congreso", "andino")
MINUTES_TABLES = {
    "resultado": "acta_resultado",
    "grupo_parlamentario": "acta_grupo",
    "congresista": "acta_congresista",
}
SECTION_VALUE_COLUMNS = {
    "bien_inmueble": {"valor": "auto_valuo"},
    "ingreso": {"valor": "total"},
}
VOTE_COUNT_COLUMNS = {"votos_si": "si", "votos_no": "no"}
SIDE_FILE_COLUMNS = {
    "electos": ("hoja_vida_id", "nombre", "partido"),
    "experiencia": ("hoja_vida_id", "experiencia_privada", "experiencia_publica"),
    "sentencias": JUDGMENT_COLUMNS,
    "data_ec": REGISTRY_COLUMNS,
}
LAYOUTS = (
    *(
        Layout(f"candidatos-{name}.db", "candidato", "candidato", {"fuente": name})
        for name in ELECTIONS
    ),
    *(
        Layout(
            f"candidatos-{name}.db",
            section,
            "declaracion",
            {"seccion": section},
            SECTION_VALUE_COLUMNS.get(section, {}),
        )
        for name in ELECTIONS
        for section in SECTION_TABLES
    ),
    *(
        Layout(f"militancia-{name}.db", register, "militancia", {"registro": register})
        for name in ELECTIONS
        for register in ("afiliacion", "proceso_electoral")
    ),
    *(
        Layout("proyectos-ley.db", name, name)
        for name in ("proyecto_ley", "seguimiento", "firmante", GROUPINGS_TABLE)
    ),
    Layout("plenos.db", "plenos", "plenos"),
    *(
        Layout(
            "asistencias-votaciones.db",
            f"{kind}_{part}",
            table,
            {"tipo": kind},
            VOTE_COUNT_COLUMNS,
        )
        for kind in (ATTENDANCE, VOTE)
        for part, table in MINUTES_TABLES.items()
    ),
    *(
        Layout(
            f"{name}.csv",
            "",
            "antecedente",
            {"archivo": name},
            fields=SIDE_FILE_COLUMNS[name],
        )
        for name in SIDE_FILE_COLUMNS
    ),
)


def intake(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Publish the raw tables from the files in the ``entrega`` table and return the rows ingested from each file.

    Downstream jobs use the target as their source. Files with an unknown path are ``ignored``. A file that is empty,
    corrupt or has any layout violation is ``rejected`` entirely and reported in ``rejected_file``; in strict mode it
    fails the job and nothing is published.
    """
    return _publish_files(
        spark.read.schema(DELIVERED_FILES_SCHEMA).parquet(f"{source}/entrega.parquet"),
        target,
        strict,
    )


def intake_folder(
    spark: SparkSession, handover: str, target: str, strict: bool = False
) -> DataFrame:
    """Publish the raw tables from the ``handover`` folder, using each file's modification time as its delivery time.

    Spark does not list empty files, so they are not reported.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(handover)
    )
    delivered_files = files.select(
        xxhash64("path").alias("archivo_id"),
        regexp_extract("path", r"/((?:hojas/[^/]+/)?[^/]+)\z", 1).alias("ruta"),
        col("content").alias("contenido"),
        col("modificationTime").cast("timestamp_ntz").alias("recibido"),
    )
    return _publish_files(delivered_files, target, strict)


def _publish_files(files: DataFrame, target: str | None, strict: bool) -> DataFrame:
    path = coalesce("ruta", lit(""))
    is_known_path = path.isin(*{layout.file for layout in LAYOUTS}) | path.rlike(
        SHEET_PATH_PATTERN
    )
    records = materialize(_parse_records(files.filter(is_known_path)))
    file_errors = aggregate_by_key(
        records.filter(isnotnull("fault")),
        ["archivo_id", "ruta"],
        F.min("fault").alias("reason"),
    )
    rejected_files = materialize(file_errors)
    valid_records = _with_groupings(
        records.join(rejected_files, "archivo_id", "left_anti")
    )
    with Warehouse(files.sparkSession, target).draft() as draft:
        if strict:
            raise_on_violations(rejected_files, lit(True))
        draft.write("rejected_file", rejected_files)
        for table in SCHEMAS:
            draft.write(table, _build_raw_table(valid_records, table))
    return union_by_name(
        [
            valid_records.select(
                "archivo_id",
                lit("loaded").alias("outcome"),
                "table_name",
                "fields",
                "items",
                "recibido",
            ),
            rejected_files.select("archivo_id", lit("rejected").alias("outcome")),
            files.filter(~is_known_path).select(
                "archivo_id", lit("ignored").alias("outcome")
            ),
        ]
    )


def _get_scalar_fields(table: str) -> list[StructField]:
    """Return a table's schema fields, excluding arrays and the delivery timestamp."""
    schema = StructType.fromDDL(INTAKE_SCHEMAS[table])
    return [
        column
        for column in schema
        if column.name != "recibido" and not isinstance(column.dataType, ArrayType)
    ]


def _parse_records(files: DataFrame) -> DataFrame:
    """Parse files into records with a ``table_name``, normalized ``fields`` and ``items``, and any error in ``fault``."""
    spark = files.sparkSession
    columns_by_file = defaultdict(dict)
    for layout in LAYOUTS:
        columns_by_file[layout.file][layout.part] = [
            layout.renamed.get(name, name) for name in layout.supplied()
        ]
    has_content = coalesce(length("contenido") > 0, lit(False))
    is_database = col("ruta").endswith(".db")
    contents = files.filter(has_content).select("archivo_id", "ruta", "contenido")
    parsed_dfs = [
        read_sqlite_records(
            contents.filter(is_database).repartition(
                spark.sparkContext.defaultParallelism
            ),
            dict(columns_by_file),
        ),
        parse_csv_records(contents.filter(~is_database).drop("ruta")).withColumn(
            "part", lit("")
        ),
        files.filter(~has_content).select(
            col("archivo_id").alias("file_id"), lit("the file is empty").alias("fault")
        ),
    ]
    records = (
        union_by_name(parsed_dfs)
        .withColumnRenamed("file_id", "archivo_id")
        .join(files.drop("contenido"), "archivo_id")
    )
    is_sheet = col("ruta").rlike(SHEET_PATH_PATTERN)
    record_number = col("number")
    records_with_layout = (
        records.filter(is_database | is_sheet | ~record_number.eqNullSafe(1))
        .withColumn("layout", col("ruta"))
        .join(
            create_local_dataframe(spark, map(_layout_to_row, LAYOUTS), LAYOUT_SCHEMA),
            ["layout", "part"],
            "left",
        )
        .withColumn("values", transform("columns", _parse_cell))
    )

    invalid_column = get(
        F.filter("values", lambda value: value["given"] & value["text"].isNull()), 0
    )["name"]
    error_message = coalesce(
        "fault",
        when(
            size("cells") != col("width"),
            format_string("record %d has %d fields", record_number, size("cells")),
        ),
        concat(
            lit("a value of "),
            invalid_column,
            format_string(" in record %d is not of its type", record_number),
        ),
    )
    sheet_fields = array(
        *(regexp_extract("ruta", SHEET_PATH_PATTERN, group) for group in (1, 2)),
        record_number.cast("string"),
    )
    table = when(is_sheet, "hoja_fila").otherwise(col("table_name"))
    return records_with_layout.select(
        "archivo_id",
        "ruta",
        "number",
        table.alias("table_name"),
        when(is_sheet, sheet_fields).otherwise(col("values.text")).alias("fields"),
        when(is_sheet, transform("cells", lambda cell: coalesce(cell, lit("")))).alias(
            "items"
        ),
        when(table.isin(*DELIVERED_TABLES), col("recibido")).alias("recibido"),
        error_message.alias("fault"),
    )


def _layout_to_row(layout: Layout) -> tuple:
    positions = {name: position for position, name in enumerate(layout.supplied())}
    columns = [
        (
            column.name,
            column.dataType.simpleString(),
            positions.get(column.name),
            layout.constants.get(column.name),
        )
        for column in _get_scalar_fields(layout.table)
    ]
    return layout.file, layout.part, layout.table, len(positions), columns


def _parse_cell(column: Column) -> Column:
    """Parse a cell into its column ``name``, a non-null flag ``given``, and ``text``, which is null on a type mismatch."""
    cell = get("cells", column["position"])
    storage_class = get("storage", column["position"])
    data_type = column["type"]

    def matches_storage_class(*classes: str) -> Column:
        return storage_class.isNull() | storage_class.isin(*classes)

    text = (
        when(column["constant"].isNotNull(), column["constant"])
        .when((data_type == "string") & matches_storage_class("text"), cell)
        .when(
            (data_type == "int") & matches_storage_class("integer"),
            parse_integer(cell).cast("string"),
        )
        .when(
            (data_type == "bigint") & matches_storage_class("integer"),
            parse_integer(cell, "bigint").cast("string"),
        )
        .when(
            (data_type == "boolean")
            & matches_storage_class("integer")
            & cell.isin("0", "1"),
            (cell == "1").cast("string"),
        )
        .when(
            (data_type == AMOUNT_TYPE) & matches_storage_class("integer", "real"),
            cell.try_cast(AMOUNT_TYPE).cast("string"),
        )
    )
    return struct(
        column["name"].alias("name"),
        cell.isNotNull().alias("given"),
        text.alias("text"),
    )


def _with_groupings(records: DataFrame) -> DataFrame:
    """Attach each bill's grouped initiatives as ``items`` in record order, joining on file and bill id."""
    table = col("table_name")
    records = records.withColumn("bill", col("fields")[0])
    sorted_groupings = sort_array(
        collect_list(struct("number", col("fields")[1].alias("grouped")))
    )["grouped"]
    bill_groupings = aggregate_by_key(
        records.filter(table == GROUPINGS_TABLE),
        ["archivo_id", "bill"],
        sorted_groupings.alias("listed"),
    )
    bills = records.filter(table == "proyecto_ley").join(
        bill_groupings, ["archivo_id", "bill"], "left"
    )
    bills = bills.withColumn("items", coalesce("listed", array())).drop("listed")
    return union_by_name(
        [records.filter(~table.isin("proyecto_ley", GROUPINGS_TABLE)), bills]
    )


def _build_raw_table(records: DataFrame, table: str) -> DataFrame:
    source_columns = {
        column.name: col("fields")[index]
        for index, column in enumerate(_get_scalar_fields(table))
    }
    source_columns["recibido"] = col("recibido")
    schema = StructType.fromDDL(SCHEMAS[table])
    typed_columns = (
        source_columns.get(column.name, col("items"))
        .cast(column.dataType)
        .alias(column.name)
        for column in schema
    )
    return records.filter(col("table_name") == table).select(*typed_columns)
