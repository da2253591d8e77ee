"""Text quality statistics, computed per row with built-in Spark functions."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from taskloom.functions.columns import alias_columns
from taskloom.llm.expressions import let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5


def _filter_duplicate_starts(starts: Column, key: Callable[[Column], Column]) -> Column:
    """Return the start positions whose key occurs more than once, or null if there are none."""

    def select_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry["key"] == F.get(sorted_entries, i - 1)["key"]) | (
                entry["key"] == F.get(sorted_entries, i + 1)["key"]
            )

        return F.filter(sorted_entries, is_duplicate)["start"]

    def find_duplicates(keys: Column) -> Column:
        entries = F.zip_with(
            keys,
            starts,
            lambda value, start: F.struct(*alias_columns(key=value, start=start)),
        )
        return F.when(
            F.size(F.array_distinct(keys)) < F.size(keys),
            let(F.sort_array(entries), select_duplicates),
        )

    return let(F.transform(starts, key), find_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Only n-grams with matching hashes are compared as strings."""

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def verify_duplicates(candidates: Column) -> Column:
        return _filter_duplicate_starts(
            candidates, lambda start: F.concat_ws(" ", *get_ngram(start))
        )

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    repeated_starts = let(
        _filter_duplicate_starts(starts, lambda start: F.xxhash64(*get_ngram(start))),
        verify_duplicates,
    )
    positions = F.flatten(
        F.transform(
            repeated_starts, lambda start: F.sequence(start, start + REPEAT_WINDOW - 1)
        )
    )
    return F.coalesce(
        F.when(
            F.size(words) > REPEAT_WINDOW, F.array_size(F.array_distinct(positions))
        ),
        F.lit(0),
    )


def compute_text_counts(text: Column) -> Column:
    """Return a struct of counts for the full text, which must not be null. Words are delimited by ASCII whitespace.

    The fields are ``n_words``, ``n_distinct_words`` and ``word_chars`` (code points in words); ``n_symbols`` (any of
    ``#*$%&|<>``); ``n_capitals``, ``n_digits`` and ``n_marks`` (any ASCII punctuation); ``n_lines`` (non-blank lines)
    and ``n_dup_lines`` (those that duplicate an earlier line); and ``n_repeat_words`` (words covered by 5-grams that
    occur more than once, including the first occurrence).
    """

    def build_counts(words: Column, lines: Column, remaining_chars: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(remaining_chars, F.lit(SYMBOL_PATTERN)),
            "n_capitals": F.regexp_count(remaining_chars, F.lit(r"\p{Lu}")),
            "n_digits": F.regexp_count(remaining_chars, F.lit("[0-9]")),
            "n_marks": F.regexp_count(remaining_chars, F.lit(r"\p{Punct}")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    # Lowercase letters and spaces make up most of a text and are in no counted class, so remove them before counting.
    stripped_text = F.regexp_replace(text, "[a-z ]+", "")
    return let(
        all_words,
        lambda words: let(
            non_blank_lines,
            lambda lines: let(stripped_text, partial(build_counts, words, lines)),
        ),
    )


def compute_text_features(counts: Column) -> dict[str, Column]:
    """Return the feature columns used by quality rules, keyed by name. A ratio with a zero denominator is 0."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / F.greatest(counts[denominator], F.lit(1))

    return {
        "n_words": counts["n_words"].cast("double"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "mark_share": ratio("n_marks", "word_chars"),
    }
