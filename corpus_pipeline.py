"""Pipeline that converts raw documents to token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``, ``labels``
and ``benchmark`` tables. Its output is written to Parquet and read back as the next stage's ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskloom.llm.chunked_bpe import encode_documents
from taskloom.llm.decontamination import drop_contaminated
from taskloom.llm.frames import unpack_row, pack_row
from taskloom.llm.jobs import BYTE_TOKENIZER
from taskloom.llm.line_dedup import remove_boilerplate_lines
from taskloom.llm.near_duplicates import drop_near_duplicates
from taskloom.llm.pretokens import resolve_tokenizer_path
from taskloom.llm.quality_rules import drop_low_quality, learn_quality_rules
from taskloom.sources.tables import read_table
from taskloom.sources.workspace import new_scratch_path, scratch_scope, write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed or learned quality rules, including those with null or empty text."""
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources and update ``n_chars``. Rows are kept even if left empty."""
    cleaned_df = remove_boilerplate_lines(
        docs.select(pack_row(docs.withColumn("text", F.lit(""))), "source", "text")
    )
    return unpack_row(
        cleaned_df, {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group. Rows with a null id are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids. Null or empty text produces no tokens."""
    return encode_documents(docs, resolve_tokenizer_path(BYTE_TOKENIZER)).select(
        "doc_id", "n_tokens", "ids"
    )


# Every stage accepts empty input and extra columns of any name. All but the last pass those columns through unchanged.
STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, deleting each stage's intermediate tables once its output is written."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        output_path = new_scratch_path(spark)
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), output_path)
    return docs
