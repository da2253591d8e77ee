"""Remove boilerplate lines that appear on many different sites, using only built-in Spark functions."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskloom.llm.expressions import let
from taskloom.llm.frames import (
    left_join_prefiltered,
    digest,
    sanitize_text,
    unpack_row,
    pack_row,
)
from taskloom.operators.joins import SkewedJoinLookup
from taskloom.sources.workspace import materialize

# An estimate within this many standard errors of the threshold, plus one site, is replaced by an exact count.
HLL_MARGIN_STD_ERRORS = 6
_WHITESPACE_CHARS = " \t\r\f\v"


def _extract_line_occurrences(docs: DataFrame, site_col: str) -> DataFrame:
    """Materialize one row per non-blank line, with its ``number`` and ``document``, ``site`` and ``line`` hashes."""
    lines = docs.select(
        sanitize_text().alias("text"), F.col(site_col).cast("string").alias("site")
    ).select(
        digest(F.col("text")).alias("document"),
        F.when(F.isnotnull("site"), F.xxhash64("site")).alias("site"),
        F.split("text", "\n").alias("lines"),
    )
    lines = lines.select(
        "document", "site", F.posexplode("lines").alias("number", "line")
    )
    trimmed_line = F.trim("line", F.lit(_WHITESPACE_CHARS))
    return materialize(
        lines.filter(trimmed_line != "").withColumn("line", digest(trimmed_line))
    )


def _find_frequent_line_hashes(
    occurrences: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    error_margin = 1 + min_sites * HLL_MARGIN_STD_ERRORS * 1.04 / math.sqrt(
        2**sketch_bits
    )
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    estimates = occurrences.groupBy("line").agg(estimate.alias("n_sites"))
    estimates = materialize(
        estimates.filter(F.col("n_sites") >= min_sites - error_margin).hint("rebalance")
    )

    is_above_margin = F.col("n_sites") > min_sites + error_margin
    borderline_lookup = SkewedJoinLookup(
        estimates.filter(~is_above_margin).select("line"), ["line"]
    )
    exact_counts = (
        borderline_lookup.attach_to(occurrences)
        .groupBy("line")
        .agg(F.count_distinct("site").alias("n_sites"))
    )
    confirmed = exact_counts.filter(F.col("n_sites") >= min_sites).withColumn(
        "is_exact", F.lit(True)
    )
    return (
        estimates.filter(is_above_margin)
        .withColumn("is_exact", F.lit(False))
        .unionByName(confirmed)
    )


def find_boilerplate_lines(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = 10,
    sketch_bits: int = 12,
) -> DataFrame:
    """Return the ``line`` digest, ``n_sites`` and ``is_exact`` for lines found on at least ``min_sites`` sites.

    Distinct sites per line are estimated with a HyperLogLog sketch of ``2 ** sketch_bits`` registers. Sketches merge
    before and after the shuffle, so even a line on every page costs only one small row per task. Exact counts are
    computed only when the estimate is near the threshold.
    """
    return _find_frequent_line_hashes(
        _extract_line_occurrences(docs, site_col), min_sites, sketch_bits
    )


def _drop_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return let(F.split(text, "\n"), join_remaining_lines)


def remove_boilerplate_lines(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = 10,
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and add ``n_removed_lines``, preserving all rows and other columns.

    Lines are split on \\n and trimmed before comparison; blank lines are always kept. Null sites are not counted, but
    their documents are still cleaned. Duplicate lines or rows within a site count once. Null text stays null, and text
    that is all boilerplate becomes empty. Existing columns with an output name are overwritten. Empty input returns
    no rows.
    """
    occurrences = _extract_line_occurrences(docs, site_col)
    boilerplate = SkewedJoinLookup(
        _find_frequent_line_hashes(occurrences, min_sites, sketch_bits).select("line"),
        ["line"],
    )
    removals = (
        boilerplate.attach_to(occurrences)
        .groupBy("document")
        .agg(F.collect_set("number").alias("numbers"))
    )
    keyed_docs = docs.select(digest(sanitize_text()).alias("document"), pack_row(docs))
    joined = left_join_prefiltered(SkewedJoinLookup(removals, ["document"]), keyed_docs)
    text = F.col("row.text").cast("string")
    line_numbers = F.col("numbers")
    output_columns = {
        "text": F.when(line_numbers.isNull(), text).otherwise(
            _drop_lines(text, line_numbers)
        ),
        "n_removed_lines": F.coalesce(F.array_size(line_numbers), F.lit(0)).cast(
            "long"
        ),
    }
    return unpack_row(joined, output_columns)
