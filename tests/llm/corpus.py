"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from taskloom.llm.pretokens import resolve_tokenizer_path
from taskloom.sources.tables import create_small_table

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va wé xi yo zü".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n ",
    "one",
    "it's  they'll 'd ''s don't\n\n  x   y \n　 z\x1c \x85 end  ",
    "a<|endoftext|>b <|endoftext|>  <|startoftext|>, <|endoftext",
    "İ. ΟΔΟΣ, é. ́x ß! 12,345.6 ²; 😀😀 日本語のテキスト。\0 ...!!",
    "x" * 5000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row digest node root counts document numbers line site holder shared block host part _uses a.b".split()


def generate_prose(seed: int, words: int = 120) -> str:
    """Generate random multi-line text. Texts from different seeds share no word trigram."""
    rng = random.Random(seed)
    separators = [" "] * 16 + [", ", ". ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) + rng.choice(separators)
        for _ in range(words)
    )


def replace_words(text: str, *positions: int, mark: str = "edit") -> str:
    """Replace the word at each given position with ``mark`` followed by the position."""
    return " ".join(
        f"{mark}{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame with conflicting columns from ``(doc_id, text[, source])`` tuples."""
    df = create_small_table(
        spark,
        [(*row, "web")[:3] for row in rows],
        "doc_id BIGINT, text STRING, source STRING",
    )
    return with_conflicting_columns(df).repartition(3)


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering prose, edge-case texts, a very long text, a duplicate row, a duplicate ID and a null ID."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *map(generate_prose, range(12)),
                generate_prose(99, 60_000),
            ]
        )
    )
    return [*rows, rows[9], (10, generate_prose(50)), (None, generate_prose(51))]


def reference_token_ids(
    tokenizer_name: str, texts: Iterable[str | None]
) -> list[list[int]]:
    """Return the expected token IDs by encoding each full text with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def unpack_token_ids(ids: bytes) -> list[int]:
    """Unpack little-endian uint32 token IDs into a list of integers."""
    return np.frombuffer(ids, "<u4").tolist()
