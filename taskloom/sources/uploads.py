"""Parsing of uploaded CSV exports, stored as one string per table row, each with its own header.

Spark's CSV reader requires files to share a header, so uploads are parsed with regular expressions
in the JVM. The patterns use possessive quantifiers to avoid backtracking and recursion on long fields.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taskloom.functions.columns import alias_columns
from taskloom.functions.parsing import null_if_missing, parse_number, trim_whitespace
from taskloom.operators.cleaning import nullify_missing_markers
from taskloom.parallel import repartition_across_cores
from taskloom.schema import DEFAULT_SITE_ID, TASK_COLUMNS
from taskloom.sources.workspace import glob_paths

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_BYTE_ORDER_MARK = "\ufeff"

# Large files are distributed across the cluster in chunks of this many records.
RECORDS_PER_CHUNK = 1000


def split_fields(record: Column) -> Column:
    """Split a CSV record into an array of fields, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )


def _unquote(field: Column) -> Column:
    inner_text = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(inner_text, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _extract_task_value(column: str) -> Column:
    """Extract the unquoted value of a task column from a ``parse_uploads`` row."""
    return _unquote(F.get("fields", F.get("positions", TASK_COLUMNS.index(column))))


def _with_lines(files: DataFrame) -> DataFrame:
    """Split each file into a ``lines`` array of CSV records, including the header."""
    text = F.regexp_replace(
        F.coalesce("csv_text", F.lit("")), rf"\A{_BYTE_ORDER_MARK}", ""
    )
    lines = F.array_remove(F.regexp_extract_all(text, F.lit(_RECORD_PATTERN)), "")
    return files.select("file_id", "site_id", lines.alias("lines"))


def _with_header_validation(files: DataFrame) -> DataFrame:
    """Validate each header, adding its ``status``, missing and extra columns, task column positions and field count."""
    required = F.lit(list(TASK_COLUMNS))

    def normalize_header(header: Column) -> Column:
        trimmed = trim_whitespace(_unquote(header))
        normalized = F.translate(F.lower(trimmed), " ", "_")
        return F.when(F.array_contains(required, normalized), normalized).otherwise(
            trimmed
        )

    names = F.coalesce(
        F.transform(split_fields(F.get("lines", 0)), normalize_header), F.array()
    )
    indexed_names = F.transform(
        "names",
        lambda name, position: F.struct(*alias_columns(label=name, position=position)),
    )
    missing = F.array_except(required, "names")
    status = (
        F.when(F.size("names") == 0, "empty")
        .when(F.size(missing) > 0, "missing_columns")
        .when(F.size(F.array_distinct("names")) < F.size("names"), "colliding_columns")
        .otherwise("accepted")
    )
    validation_cols = {
        "status": status,
        "missing": missing,
        "extras": F.filter(
            indexed_names, lambda column: ~F.array_contains(required, column["label"])
        ),
        "positions": F.transform(
            required, lambda name: F.array_position("names", name).cast("int") - 1
        ),
        "width": F.size("names"),
    }
    return files.withColumn("names", names).withColumns(validation_cols).drop("names")


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder as uploads for the default site. Raises ``FileNotFoundError`` for a missing path.

    Each file becomes one row; use ``read_task_csv`` for exports too large to fit in a row.
    """
    if not glob_paths(spark, str(path)):
        raise FileNotFoundError(f"No task export at {path}")
    file_path = F.col("_metadata.file_path")
    site_id = F.lit(DEFAULT_SITE_ID).cast("bigint")
    columns = alias_columns(
        file_id=F.xxhash64(file_path),
        site_id=site_id,
        file_name=file_path,
        csv_text=F.col("value"),
    )
    return spark.read.text(str(path), wholetext=True).select(*columns)


def parse_uploads(files: DataFrame) -> DataFrame:
    """Validate each file's header and split the file into records.

    The result is the input to the other functions in this module. It has one row per data record, or a single
    row with a null ``record`` for a file with no data. Each row includes its file's header validation result.
    """
    chunk_starts = F.sequence(
        F.lit(2), F.greatest(F.size("lines"), F.lit(2)), F.lit(RECORDS_PER_CHUNK)
    )
    chunks = (
        _with_header_validation(_with_lines(files))
        .withColumn("first_line", F.explode(chunk_starts))
        .withColumn("lines", F.slice("lines", "first_line", RECORDS_PER_CHUNK))
    )
    return (
        repartition_across_cores(chunks, "file_id", "first_line")
        .select("*", F.posexplode_outer("lines").alias("step", "record"))
        .withColumn("record_number", F.col("first_line") + F.col("step") - 1)
        .withColumn("fields", split_fields(F.col("record")))
        .withColumn(
            "overlong",
            F.col("record").isNotNull() & (F.size("fields") > F.col("width")),
        )
        .drop("lines", "first_line", "step", "width")
    )


def build_upload_ledger(records: DataFrame) -> DataFrame:
    """Return one row per file with its status, missing and extra columns, record counts and total loaded cost."""
    header_cols = alias_columns(
        missing_columns=F.array_join("missing", "|"),
        extra_columns=F.array_join("extras.label", "|"),
    )
    record_count = F.count("record")
    overlong_count = F.count_if("overlong")
    total_cost = F.sum(F.when(~F.col("overlong"), F.col("cost")))

    def zero_unless_accepted(metric: Column) -> Column:
        return F.coalesce(F.when(F.col("status") == "accepted", metric), F.lit(0))

    return (
        records.withColumn("cost", _extract_task_value("cost_per_task"))
        .withColumn("cost", parse_number(F.col("cost")))
        .groupBy("file_id", "site_id", "status", *header_cols)
        .agg(
            record_count.alias("record_count"),
            overlong_count.alias("overlong_count"),
            zero_unless_accepted(record_count - overlong_count).alias("loaded_rows"),
            zero_unless_accepted(overlong_count).alias("quarantined_rows"),
            zero_unless_accepted(total_cost).alias("loaded_cost"),
        )
    )


def extract_task_rows(records: DataFrame) -> DataFrame:
    """Convert valid records from accepted files to raw task rows, with any extra columns in the ``extra_values`` map."""
    extra_values = F.transform(
        "extras",
        lambda extra: null_if_missing(_unquote(F.get("fields", extra["position"]))),
    )
    task_rows = records.filter(
        "status = 'accepted' AND record IS NOT NULL AND NOT overlong"
    ).select(
        "file_id",
        "site_id",
        *(_extract_task_value(column).alias(column) for column in TASK_COLUMNS),
        F.map_from_arrays("extras.label", extra_values).alias("extra_values"),
    )
    return nullify_missing_markers(task_rows)


def to_raw_log(task_rows: DataFrame) -> DataFrame:
    """Convert ``extract_task_rows`` output to a raw log whose records are independent of source file and column order.

    ``extra_values`` becomes a JSON object of its non-null entries, sorted by key.
    """
    non_null_entries = F.array_sort(
        F.filter(
            F.map_entries("extra_values"), lambda entry: entry["value"].isNotNull()
        )
    )
    return task_rows.drop("file_id").withColumn(
        "extra_values", F.to_json(F.map_from_entries(non_null_entries))
    )


def overlong_records(records: DataFrame) -> DataFrame:
    """Return the raw records from accepted files that have more fields than their header."""
    return records.filter("status = 'accepted' AND overlong").select(
        "file_id", "site_id", "record_number", "record"
    )


def rejected_files(records: DataFrame) -> DataFrame:
    """Return the files that failed header validation, with the reason for rejection."""
    ledger = build_upload_ledger(records.filter("status <> 'accepted'"))
    return ledger.select(
        "file_id",
        "site_id",
        "status",
        "missing_columns",
        "extra_columns",
        "record_count",
    )
