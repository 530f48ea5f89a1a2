"""Read supplementary CSV files by column position using an explicit schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    concat,
    isnull,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    try_validate_utf8,
    when,
)

from curul.sources.warehouse import Warehouse

# Spark substitutes ``nullValue`` for unquoted empty fields and reads any field equal to it as null.
# With the default, '', quoted empty strings would become null too.
_NULL_SENTINEL = "\0null\0"

# RFC 4180 grammar, allowing LF or CRLF. Possessive quantifiers avoid backtracking, so any file matches in one pass.
_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"


def read_positional_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read UTF-8 CSV files by column position, skipping each file's header because the headers are unreliable.

    Unquoted empty fields become null and quoted ones ``''``. Spaces, backslashes and line breaks in fields are
    preserved. A record with the wrong field count or an unparseable number fails any job that reads all its columns.
    """
    return spark.read.schema(schema).csv(
        path,
        header=True,
        enforceSchema=True,
        multiLine=True,
        lineSep=_detect_line_separator(spark, path),
        escape='"',
        nullValue=_NULL_SENTINEL,
        mode="FAILFAST",
    )


def load_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    table: str,
    target: str | None = None,
    append: bool = False,
) -> DataFrame:
    """Load CSV files into a warehouse table, overwriting it unless ``append`` is set."""
    df = read_positional_csv(spark, path, schema)
    with Warehouse(spark, target).draft() as draft:
        if append:
            draft.append(table, df)
        else:
            draft.write(table, df)
    return draft[table]


def parse_csv_records(files_df: DataFrame) -> DataFrame:
    """Parse (file ID, bytes) rows into one row per CSV record, with its ``cells`` and 1-based ``number``.

    Unquoted empty fields become null, and empty lines have no cells. A file with invalid UTF-8 or malformed CSV yields
    a single row with the error in ``fault``.
    """
    text = regexp_replace(
        try_validate_utf8(col("content").cast("string")), r"\A\x{FEFF}", ""
    )
    decoded_df = files_df.toDF("file_id", "content").select(
        "file_id", text.alias("text")
    )
    is_valid_csv = col("text").rlike(rf"\A(?:{_RECORD_PATTERN})++\z")
    validated_df = decoded_df.withColumn(
        "fault", when(isnull("text"), "not UTF-8").when(~is_valid_csv, "not CSV")
    )
    records = when(isnull("fault"), regexp_extract_all("text", lit(_RECORD_PATTERN), 1))
    fields = regexp_extract_all(concat("col", lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)
    cells = when(col("col") == "", array()).otherwise(transform(fields, _unquote_field))
    exploded_df = validated_df.select("file_id", "fault", posexplode_outer(records))
    return exploded_df.select(
        "file_id",
        (col("pos") + 1).cast("bigint").alias("number"),
        cells.alias("cells"),
        "fault",
    )


def _unquote_field(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).when(field != "", field)


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Detect the line separator from the headers. Spark's auto-detection would normalize line breaks inside fields."""
    lines_df = spark.read.text(path, lineSep="\n").filter(
        col("_metadata.file_block_start") == 0
    )
    line_endings_df = lines_df.select(
        "_metadata.file_path",
        monotonically_increasing_id().alias("order"),
        col("value").endswith("\r").alias("with_return"),
    )
    headers_df = line_endings_df.groupBy("file_path").agg(
        min_by("with_return", "order").alias("with_return")
    )
    any_crlf, all_crlf = headers_df.agg(
        bool_or("with_return"), bool_and("with_return")
    ).first()
    if any_crlf != all_crlf:
        raise ValueError(
            f"the files in {path} mix CRLF and LF line ends; load them separately"
        )
    return "\r\n" if all_crlf else "\n"
