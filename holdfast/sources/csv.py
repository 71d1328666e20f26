"""Read and write CSV (header row, comma delimiter, doubled-quote escaping), preserving field values.

Fields may contain line breaks, so files are not splittable and each is read by a single task. Exports
write one file per task, and large inputs should likewise be split across many files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import BooleanType, DataType, DoubleType, LongType, StructType

from holdfast.operators.profiling import MISSING_MARKERS, infer_column_types
from holdfast.schema import TEXT, build_nullable_schema

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
_READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}
_WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
_INFERRED_TYPES = {
    "integer": LongType(),
    "decimal": DoubleType(),
    "boolean": BooleanType(),
}
# Preserve "NA" in string columns because it is Namibia's country code.
_TEXT_MISSING_MARKERS = [marker for marker in MISSING_MARKERS if marker != "NA"]

Reader = DataFrameReader | DataStreamReader


class HeaderMismatchError(ValueError):
    """Raised when a CSV header does not match the expected columns."""


def write_csv(df: DataFrame, path: str, **options: str) -> None:
    """Write CSV files to a new directory. Nulls become empty fields, and timestamps are truncated to seconds."""
    df.write.options(**_WRITE_OPTIONS, **options).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None, **options: str
) -> DataFrame:
    """Read CSV using ``schema``, or as strings if it is omitted. Empty fields become null.

    A malformed row, or a header that does not match the schema, fails the job that reads it.
    ``options`` are passed to Spark's reader.
    """
    return spark.read.options(**{**_READ_OPTIONS, **options}).csv(path, schema=schema)


def _detect_line_separator_options(spark: SparkSession, path: str) -> dict[str, str]:
    """Return the ``lineSep`` option for CRLF input. Without it, Spark converts CRLF to LF inside quoted fields."""
    header = spark.read.text(path, lineSep="\n").first()
    return {"lineSep": "\r\n"} if header and header.value.endswith("\r") else {}


def configure_csv_reader(reader: Reader, spark: SparkSession, path: str) -> Reader:
    """Configure a batch or streaming reader with the all-string schema and line separator of the CSV at ``path``."""
    options = _detect_line_separator_options(spark, path)
    return (
        reader.format("csv")
        .options(**_READ_OPTIONS, **options)
        .schema(read_csv(spark, path, **options).schema)
    )


def cast_text_column(name: str, data_type: DataType) -> Column:
    """Cast a string column. Blanks, markers such as ``NULL`` and ``N/A``, and unparseable values become null."""
    missing_markers = _TEXT_MISSING_MARKERS if data_type == TEXT else MISSING_MARKERS
    return when(~col(name).isin(*missing_markers), col(name).try_cast(data_type)).alias(
        name
    )


def read_csv_raw(
    spark: SparkSession, path: str, schema: StructType | None = None, **options: str
) -> DataFrame:
    """Read every field as a raw string, preserving missing-value markers and empty strings.

    Line endings may be LF or CRLF, but must be consistent across files.

    Raises:
        HeaderMismatchError: if ``schema`` is given and the header does not match its columns.
    """
    options = {**_detect_line_separator_options(spark, path), **options}
    raw_df = read_csv(spark, path, **options)
    if schema is not None:
        if raw_df.columns != schema.names:
            raise HeaderMismatchError(
                f"{path} has the columns {raw_df.columns}, expected {schema.names}"
            )
        raw_df = read_csv(spark, path, schema, **options)
    return raw_df.fillna("")


def read_csv_typed(
    spark: SparkSession, path: str, schema: StructType | None = None, **options: str
) -> DataFrame:
    """Read CSV and cast it to ``schema``, or to types inferred from all rows if no schema is given.

    Missing values are handled as in :func:`cast_text_column`.
    """
    raw_df = read_csv_raw(
        spark,
        path,
        schema and build_nullable_schema(dict.fromkeys(schema.names, TEXT)),
        **options,
    )
    if schema is None:
        inferred_types = infer_column_types(raw_df).collect()
        data_types = {
            row.column_name: _INFERRED_TYPES.get(row.inferred_type, TEXT)
            for row in inferred_types
        }
    else:
        data_types = {field.name: field.dataType for field in schema}
    return raw_df.select(
        *[cast_text_column(name, data_types[name]) for name in raw_df.columns]
    )
