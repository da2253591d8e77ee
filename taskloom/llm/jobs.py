"""Jobs that apply one text operator, with its production settings, to a whole table in ``data_dir``.

Where an operator's output is large, its job returns a manifest of counts and digests for auditing the run.
"""

import hashlib
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from taskloom.functions.columns import alias_columns
from taskloom.llm.batches import Batches, slice_batches
from taskloom.llm.chat import ChatTemplate, format_turns, validate_conversations
from taskloom.llm.chunked_bpe import encode_documents
from taskloom.llm.decontamination import flag_contaminated
from taskloom.llm.line_dedup import remove_boilerplate_lines
from taskloom.llm.near_duplicates import cluster_near_duplicates
from taskloom.llm.page_templates import extract_articles
from taskloom.llm.pretokens import TOKEN_ID_DTYPE, resolve_tokenizer_path
from taskloom.llm.quality_rules import (
    REPORTED_COUNTS,
    evaluate_quality,
    learn_quality_rules,
)
from taskloom.llm.secret_scan import SIGNATURES, scan_secrets
from taskloom.llm.token_counts import count_tokens
from taskloom.llm.token_store import read_token_store, write_token_store
from taskloom.sources.tables import read_table
from taskloom.sources.workspace import materialize, new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
CONTEXT_TOKENS = 1024

_CONVERSATION_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to a new store, read it back, and return each document's offset, length and checksum."""
    store_path = output_dir or new_scratch_path(spark)
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_store(
        read_table(spark, data_dir, "documents"),
        store_path,
        tokenizer_path,
        END_OF_DOCUMENT,
    )
    n_tokens = (F.octet_length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long")
    return read_token_store(spark, store_path).select(
        "doc_id", "start", *alias_columns(n_tokens=n_tokens, ids_crc32=F.crc32("ids"))
    )


def encoding_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode the documents, and return digests of both results and the number of reused chunks."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    digests = alias_columns(
        ids_sha256=F.sha2("ids", 256), decoded_sha256=F.sha2("decoded", 256)
    )
    encoded = encode_documents(docs, tokenizer_path, with_decoded=True)
    return encoded.select("doc_id", "n_tokens", *digests, "n_chunks", "n_shared_chunks")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from the documents."""
    return remove_boilerplate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the labels, and return each document's statistics and filter result."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    evaluated = evaluate_quality(
        docs, learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )
    return evaluated.select(
        "doc_id", *REPORTED_COUNTS, "base_failed", "kept", "rejected_by"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    articles = extract_articles(read_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of secrets in each document without exposing their values."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    kinds = [signature.kind for signature in SIGNATURES]
    return scan_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        *alias_columns(
            base_sha256=F.sha2(format_spans(filter_by_kind(*kinds)), 256),
            spans=format_spans(F.col("secrets")),
        ),
    )


def _digest_conversations(batches: Batches) -> Batches:
    """Hash each conversation's sorted turns incrementally, to avoid holding a whole conversation in memory."""

    def compute_digests(conv_id: int | None, turns) -> tuple:
        transcript_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for turn in turns:
            transcript_hash.update(turn["transcript"].encode())
            loss_hash.update(turn["learned"].encode())
            n_turns += turn["n_turns"]
            loss_chars += len(turn["learned"])
            formatted_chars += turn["chars"]
        return (
            conv_id,
            n_turns,
            transcript_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    rows = (
        row
        for batch in slice_batches(batches, "transcript")
        for row in batch.to_pylist()
    )
    for digest_rows in batched(
        (compute_digests(*group) for group in groupby(rows, itemgetter("conv_id"))),
        10_000,
    ):
        yield pa.record_batch(
            list(map(list, zip(*digest_rows))), _CONVERSATION_DIGEST_SCHEMA
        )


def audit_chat_format(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format and materialize conversations, parse them back, and hash their turns and the text included in the loss."""
    formatted = materialize(format_turns(turns, template))
    text = F.concat_ws("", "segments.text")
    loss_texts = F.transform(
        F.filter("segments", lambda s: s["loss"]),
        lambda s: template.unescaped(s["text"]),
    )
    parsed = formatted.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "position",
        *alias_columns(
            turns=template.parse(text),
            learned=F.concat_ws("", loss_texts),
            chars=F.length(text),
        ),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    parsed = parsed.withColumns(
        {"transcript": F.concat_ws("", lines), "n_turns": F.size("turns")}
    ).drop("turns")
    ordered = parsed.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    digests = ordered.mapInArrow(
        _digest_conversations, from_arrow_schema(_CONVERSATION_DIGEST_SCHEMA)
    )
    validation_results = (
        validate_conversations(formatted, template.machine)
        .withColumnRenamed("conv_id", "id")
        .drop("n_turns")
    )
    return digests.join(
        validation_results, F.col("conv_id").eqNullSafe(F.col("id"))
    ).drop("id")


def chat_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations, validate their turn order, and return digests of the formatted content."""
    return audit_chat_format(read_table(spark, data_dir, "conversations"))
