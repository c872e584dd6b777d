"""The time rule shared by every feed.

After trimming edge spaces, a text ``YYYY-MM-DD``, optionally followed by a space or
``T`` and ``HH:MM`` with optional ``:SS`` and an optional fraction, optionally followed
by ``Z`` or ``+HH:MM`` / ``-HH:MM``, is that instant in UTC; text without a zone is UTC.
Anything else (words, day-first dates, impossible dates, null) gives null.

The text is first validated with a strict pattern and then rebuilt in a canonical
form carrying an explicit zone, so the result never depends on the session time zone.
Spark's own string-to-timestamp cast does the calendar work (and rejects impossible
dates such as February 30 with ``try_cast``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"\d{4}-\d{2}-\d{2}"
_ZONE = r"(?:Z|[+-]\d{2}:\d{2})"
# The whole accepted grammar: date, optional clock (HH:MM[:SS[.fraction]]), optional zone.
INSTANT_PATTERN = rf"{_DATE}(?:[ T]\d{{2}}:\d{{2}}(?::\d{{2}}(?:\.\d+)?)?)?{_ZONE}?"

# The usual form lacks only its zone.
_USUAL = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(?:\.\d+)?\z"

# Rewrites of all other texts, applied in order; each one reads the previous result once, so the input
# expression (often itself a parse of a CSV line) appears once in the plan.
_REWRITES = (
    # text outside the grammar becomes unreadable
    (rf"(?s)^(?!{INSTANT_PATTERN}\z).*", "unreadable"),
    # a bare date is midnight
    (rf"^({_DATE})({_ZONE})?\z", "$1 00:00:00$2"),
    # HH:MM gets its seconds
    (rf"^({_DATE})[ T](\d{{2}}:\d{{2}})({_ZONE})?\z", "$1 $2:00$3"),
    # no zone means UTC
    (rf"^({_DATE}[ T]\d{{2}}:\d{{2}}:\d{{2}}(?:\.\d+)?)\z", "$1Z"),
)


def parse_instant(text: Column | str) -> Column:
    """Parse ``text`` under the time rule into a ``TIMESTAMP`` (UTC instant) or null."""
    c = F.col(text) if isinstance(text, str) else text
    usual = s = F.trim(c)
    for pattern, replacement in _REWRITES:
        s = F.regexp_replace(s, pattern, replacement)
    return F.when(usual.rlike(_USUAL), F.concat(usual, F.lit("Z"))).otherwise(s).try_cast("timestamp")


_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(c)
    midnight = micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))
    # An exact integer division: a floating-point one rounds the last moments of far-future days up.
    return F.date_from_unix_date(F.call_function("div", midnight, F.lit(_MICROS_PER_DAY)).cast("int"))
