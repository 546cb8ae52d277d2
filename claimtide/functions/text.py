"""String helpers shared by every rule set.

Source systems pad codes with spaces, tabs and no-break spaces, so a plain
``trim`` (which only removes ASCII spaces) is not enough.  ``strip_ws``
removes every character with the Unicode ``White_Space`` property from both
ends, using Spark's character-set ``btrim`` so it stays inside whole-stage
codegen (no regular expression, no Python).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space property: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark,
# en quad .. hair space (U+2000..U+200A), line separator, paragraph separator,
# narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE_CODEPOINTS: tuple[int, ...] = (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680,
    *range(0x2000, 0x200B),
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
)
WHITESPACE: str = "".join(chr(c) for c in WHITESPACE_CODEPOINTS)

# The same character set as a DuckDB expression, for the SQL cross-checks.
WHITESPACE_SQL: str = " || ".join(f"chr({c})" for c in WHITESPACE_CODEPOINTS)

# Claim statuses the pipeline accepts once normalized.
ACCEPTED_STATUSES: tuple[str, ...] = ("PAID", "PENDING", "DENIED")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def norm_upper(c: Column | str) -> Column:
    """Strip Unicode white space, then upper-case (status and state codes)."""
    return F.upper(strip_ws(c))


def is_blank(c: Column | str) -> Column:
    """True when NULL or empty after stripping; never NULL itself."""
    s = strip_ws(c)
    return s.isNull() | (s == F.lit(""))


def strip_sql(expr: str) -> str:
    """DuckDB text of ``strip_ws`` applied to ``expr``."""
    return f"trim({expr}, {WHITESPACE_SQL})"


def norm_upper_sql(expr: str) -> str:
    """DuckDB text of ``norm_upper`` applied to ``expr``."""
    return f"upper({strip_sql(expr)})"


ACCEPTED_SQL: str = ", ".join(f"'{s}'" for s in ACCEPTED_STATUSES)
