"""Read task exports from CSV files and write report tables as CSV."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from taskloom.operators.cleaning import nullify_missing_markers, normalize_headers
from taskloom.parallel import map_concurrently
from taskloom.sources.uploads import split_fields
from taskloom.sources.workspace import glob_paths, materialize

# RFC 4180 without trimming, to preserve whitespace, quotes, line breaks and microseconds.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# A multiline CSV file is not splittable and is read by a single task, so cap the records per output file.
RECORDS_PER_FILE = 200_000
# Match a line that has no unterminated quoted field.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_COMPLETE_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
# Holds the raw text of a record whose field count differs from the header's.
_MALFORMED_RECORD_COLUMN = "_uneven_record"


def _has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Check whether any line ends inside a quoted field. The files are scanned in parallel."""
    line = F.col("value")
    return (
        not spark.read.text(path)
        .filter(line.contains('"') & ~line.rlike(_COMPLETE_LINE_PATTERN))
        .isEmpty()
    )


def read_task_csv(
    spark: SparkSession, path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Read a task export, or a folder of exports with the same header, as string columns.

    Headers are normalized to the task column names, missing-value markers become null and short records are padded.
    Large files are split across Spark tasks unless a quoted field contains a line break. Records with more fields
    than the header are written to ``quarantine_path`` and excluded from the result.

    Raises ``FileNotFoundError`` for a missing path, and ``ValueError`` for an invalid header or for overlong records
    when ``quarantine_path`` is not set.
    """
    path = str(path)
    if not glob_paths(spark, path):
        raise FileNotFoundError(f"No task export at {path}")
    multi_line = _has_quoted_line_breaks(spark, path)

    def build_reader(**options: object) -> DataFrameReader:
        return spark.read.options(
            **{**_CSV_OPTIONS, "multiLine": multi_line, **options}
        )

    # Spark renames duplicate headers, so read the header as a data row to validate it.
    header_row = build_reader(header=False).csv(path).head() or ()
    headers = [name or f"unnamed_{index}" for index, name in enumerate(header_row)]
    column_names = normalize_headers(headers)
    schema = StructType(
        [
            StructField(name, StringType())
            for name in (*headers, _MALFORMED_RECORD_COLUMN)
        ]
    )
    # Spark can verify that every file has the same header, provided that no column is unnamed.
    parsed = build_reader(
        enforceSchema=not all(header_row),
        columnNameOfCorruptRecord=_MALFORMED_RECORD_COLUMN,
    ).csv(path, schema)
    # Spark only checks the field count when all columns are read, so materialize before any column pruning.
    records = materialize(parsed.toDF(*column_names, _MALFORMED_RECORD_COLUMN))

    is_overlong = F.isnotnull(_MALFORMED_RECORD_COLUMN) & (
        F.size(split_fields(F.btrim(F.col(_MALFORMED_RECORD_COLUMN), F.lit("\r\n"))))
        > len(column_names)
    )
    overlong_df = records.filter(is_overlong).select(
        F.col(_MALFORMED_RECORD_COLUMN).alias("record")
    )
    if quarantine_path is not None:
        write_csv(overlong_df, str(quarantine_path))
    elif sample := overlong_df.head():
        raise ValueError(
            f"{overlong_df.count()} records have more fields than the header, such as: {sample.record:.200}"
        )
    return nullify_missing_markers(
        records.filter(~is_overlong).drop(_MALFORMED_RECORD_COLUMN)
    )


def write_csv(df: DataFrame, path: str, compressed: bool = False) -> DataFrame:
    """Overwrite ``path`` with CSV files, gzipped if ``compressed``, and return a DataFrame that reads them back."""
    writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE)
    writer.csv(path, mode="overwrite", compression="gzip" if compressed else None)
    return df.sparkSession.read.options(
        **_CSV_OPTIONS, multiLine=True, lineSep="\n"
    ).csv(path, df.schema)


def write_reports(
    output_dir: str,
    reports: Mapping[str, DataFrame],
    write_fn: Callable[[DataFrame, str], DataFrame] = write_csv,
) -> dict[str, DataFrame]:
    """Write the reports concurrently to ``<output_dir>/<name>`` and return DataFrames that read them back."""
    spark = next(iter(reports.values())).sparkSession
    written = map_concurrently(
        spark, lambda name: write_fn(reports[name], f"{output_dir}/{name}"), reports
    )
    return dict(zip(reports, written))
