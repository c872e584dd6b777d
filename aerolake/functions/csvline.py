"""Splitting one CSV line into named text fields.

Fields are separated by commas; a field that starts with a double quote runs to its
closing quote, a doubled quote inside stands for one quote and the enclosing quotes
are removed.  An empty field is null, missing trailing fields are null and fields
beyond the declared ones are dropped.  Nothing is trimmed or normalised.

Spark's CSV tokenizer (``from_csv``) does exactly this on the JVM, so a line never
leaves whole-stage execution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CSV_LINE_OPTIONS = {
    "mode": "PERMISSIVE",
    "quote": '"',
    # a doubled quote is the only escape; a backslash is an ordinary character
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxCharsPerColumn": "-1",
}


def split_csv_line(line: Column | str, fields: Sequence[str]) -> Column:
    """Return a struct with one string field per name in ``fields``."""
    c = F.col(line) if isinstance(line, str) else line
    ddl = ", ".join(f"`{f}` STRING" for f in fields)
    return F.from_csv(c, ddl, CSV_LINE_OPTIONS)


def is_blank(line: Column | str) -> Column:
    """True for an empty line or one holding only whitespace."""
    c = F.col(line) if isinstance(line, str) else line
    return c.rlike(r"^\s*\z")
