"""Turning exported text into numbers, flags and times.

Unusable text gives null, never an error, and no result depends on the session's time zone or locale.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from taskloom.functions.arithmetic import finite

# Texts that spreadsheets and export tools write for a missing value.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# How sites spell the delay flag, in lower case.
DELAYED_WORDS = ("1", "yes", "true", "y", "delayed")
ON_TIME_WORDS = ("0", "no", "false", "n", "on time", "ontime")

_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
# The years 1678 to 2261. Others are placeholders such as 9999, not readings of a clock.
_YEAR = r"(2[01]\d\d|22[0-5]\d|226[01]|1[7-9]\d\d|16[89]\d|167[89])"
_ISO_TIME = _YEAR + r"-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?)?"
_TIME_FIELDS = {
    "yyyy": _YEAR,
    **dict.fromkeys(("MM", "dd", "HH", "mm", "ss"), r"(\d\d)"),
}
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"


def _full_match_pattern(*patterns: str) -> str:
    """A regular expression for texts that are one of the patterns between ASCII white space."""
    return rf"\A\s*+(?:{'|'.join(patterns)})\s*+\z"


def trim_whitespace(text: Column) -> Column:
    """The text without ASCII white space at either end; ``trim`` would leave tabs."""
    return F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))


def null_if_missing(text: Column) -> Column:
    """Null for a text that is exactly a missing marker, else the text."""
    return F.when(~text.isin(*MISSING_MARKERS), text)


def parse_number(text: Column) -> Column:
    """A finite decimal number. The pattern keeps out what a cast alone would accept, such as ``1d``."""
    return finite(
        F.when(text.rlike(_full_match_pattern(_NUMBER)), text.try_cast("double"))
    )


def parse_delay_flag(text: Column) -> Column:
    """1 for delayed and 0 for on time. A number that is no known spelling is delayed if above 0."""
    return (
        F.when(
            text.rlike(
                "(?i)" + _full_match_pattern(*DELAYED_WORDS, r"\+?inf(?:inity)?")
            ),
            1.0,
        )
        .when(
            text.rlike(
                "(?i)"
                + _full_match_pattern(*ON_TIME_WORDS, "-inf(?:inity)?", "[+-]?nan")
            ),
            0.0,
        )
        .when(
            text.rlike(_full_match_pattern(_NUMBER)),
            (text.try_cast("double") > 0).cast("double"),
        )
    )


class TimeLayout(NamedTuple):
    """A way to write a time: a regular expression, and the replacement that turns its match into ISO form."""

    name: str
    pattern: str
    iso_form: str

    @classmethod
    def of(cls, name: str, layout: str) -> "TimeLayout":
        """A layout such as ``dd.MM.yyyy HH:mm``.

        ``yyyy``, ``MM`` and ``dd`` are required, and ``HH``, ``mm`` and ``ss`` are 0 if absent. ``XXX`` is a zone,
        which is dropped and not applied. Anything else stands for itself.
        """
        parts = re.findall(f"{'|'.join(_TIME_FIELDS)}|XXX|.", layout)
        fields = [part for part in parts if part in _TIME_FIELDS]
        if not {"yyyy", "MM", "dd"} <= set(fields):
            raise ValueError(f"The time layout {layout!r} needs yyyy, MM and dd.")
        groups = (
            f"${fields.index(field) + 1}" if field in fields else "00"
            for field in _TIME_FIELDS
        )
        pattern = "".join(
            _ZONE if part == "XXX" else _TIME_FIELDS.get(part, re.escape(part))
            for part in parts
        )
        return cls(name, pattern, "{}-{}-{} {}:{}:{}".format(*groups))

    def parse(self, text: Column) -> Column:
        """The wall-clock time that a text in this layout shows."""
        pattern = _full_match_pattern(self.pattern)
        in_iso_form = (
            text
            if self.iso_form == "$0"
            else F.regexp_replace(text, pattern, self.iso_form)
        )
        return F.when(text.rlike(pattern), in_iso_form).try_cast("timestamp_ntz")


STANDARD_LAYOUTS = (
    TimeLayout("iso", _ISO_TIME, "$0"),
    TimeLayout.of("month_first", "MM/dd/yyyy HH:mm"),
)


def parse_time(text: Column) -> Column:
    """A wall-clock time written as ``yyyy-MM-dd[ HH:mm[:ss[.ffffff]]]`` or ``MM/dd/yyyy HH:mm``."""
    return F.coalesce(*(layout.parse(text) for layout in STANDARD_LAYOUTS))
