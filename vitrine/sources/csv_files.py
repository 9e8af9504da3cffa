"""Read and write folders of CSV files, compressed or not, that share one schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from vitrine.functions.arrays import evaluate_once
from vitrine.functions.csv_text import ends_inside_quotes
from vitrine.operators.columns import column
from vitrine.sources.csv_records import validate_and_drop_headers, read_records
from vitrine.storage import claim_table

# Cap the size of exported files, because most readers cannot split a file with quoted line breaks across tasks.
RECORDS_PER_FILE = 2_000_000
CORRUPT_RECORD_COLUMN = "broken_record"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool | None = None,
    **options: object,
) -> DataFrame:
    """Read RFC 4180 files with a header. Without ``schema``, types are inferred in an extra pass.

    With a schema, a mismatched header fails the read instead of being mapped by position. Malformed records also
    fail the read, unless the schema includes the string column ``CORRUPT_RECORD_COLUMN`` to capture them.

    Uncompressed files are split across tasks, even if they are ``multi_line`` (have quoted line breaks). If omitted,
    ``multi_line`` is detected by scanning the lines. A file is rejected if an unclosed quote would consume later
    records. A multi-line file is read by a single task only for schema inference or when there are partition columns.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    lines = spark.read.text(path)
    if multi_line is None:
        multi_line = not lines.filter(ends_inside_quotes(F.col("value"))).isEmpty()
    if not multi_line or lines.columns != ["value"]:
        return _scan(spark, path, schema, multi_line, **options)

    records = read_records(spark, path)
    has_unclosed_quote = (F.col("reason") != "stray_quote") | (
        F.col("reason").isNotNull() & F.col("record").contains("\n")
    )
    if (
        error_location := records.filter(has_unclosed_quote)
        .agg(F.min(F.struct("file", "line_no")))
        .first()[0]
    ):
        raise ValueError(
            "{} has an unclosed quote in line {}; without multi_line, it spoils only that".format(
                *error_location
            )
        )
    schema = schema or _scan(spark, path, None, multi_line, **options).schema
    parsed_row = F.from_csv(
        "record", schema.toDDL(), {**options, **_build_parser_options(schema)}
    )
    expected_columns = [name for name in schema.names if name != CORRUPT_RECORD_COLUMN]
    return (
        validate_and_drop_headers(records, expected_columns)
        .select(evaluate_once(parsed_row).alias("row"))
        .select("row.*")
    )


def write_csv(
    df: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Create or overwrite the CSV export ``name`` in ``folder``, and read it back.

    Every file has a header. Nulls, NaNs and empty strings are all written as empty fields and read
    back as null; all other values round-trip unchanged. The output is partitioned by the
    ``partition_by`` columns.
    """
    path = claim_table(df.sparkSession, folder, name)
    writer = df.select(
        [_format_for_export(field) for field in df.schema]
    ).write.partitionBy(*partition_by)
    writer.options(
        maxRecordsPerFile=RECORDS_PER_FILE, partitionOverwriteMode="static"
    ).csv(
        path,
        mode="overwrite",
        compression=compression,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return _scan(df.sparkSession, path, df.schema, multi_line=True).select(
        *map(column, df.columns)
    )


def _scan(
    spark: SparkSession,
    path: str,
    schema: StructType | None,
    multi_line: bool,
    **options: object,
) -> DataFrame:
    return spark.read.options(**{**options, **_build_parser_options(schema)}).csv(
        path,
        schema=schema,
        inferSchema=schema is None,
        enforceSchema=False,
        header=True,
        multiLine=multi_line,
        unescapedQuoteHandling="RAISE_ERROR" if multi_line else None,
    )


def _build_parser_options(schema: StructType | None) -> dict[str, str]:
    mode = (
        "PERMISSIVE" if schema and CORRUPT_RECORD_COLUMN in schema.names else "FAILFAST"
    )
    return {
        "escape": '"',
        "mode": mode,
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    }


def _format_for_export(field: StructField) -> Column:
    value = column(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return F.when(~F.isnan(value), value).alias(field.name)
    if isinstance(field.dataType, StringType):
        return F.when(value != "", value).alias(field.name)
    return value
