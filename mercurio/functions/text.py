"""Column expressions that normalise product codes and free text.

Codes arrive typed by hand: outer blanks, tabs, non-breaking spaces, lower case and
suffix variants all occur. Each expression here is a built-in Spark expression, so it
runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space: the ASCII controls tab to carriage return, next-line (U+0085),
# and every space, line and paragraph separator (category Z, which holds U+00A0).
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x85\p{Z}]"
OUTER_WHITESPACE = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
# The same characters listed one by one, for trimming without a regular expression:
# tab to carriage return, space, next-line, no-break space, ogham space mark, en quad to
# hair space, line separator, paragraph separator, narrow no-break space, medium
# mathematical space and ideographic space.
WHITESPACE_CHARS = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
                    + "\u2028\u2029\u202f\u205f\u3000")

# Variant suffixes that mark a colour or finish of a base product code.
VARIANT_SUFFIXES = ("-C", "-N", "-D", "-LD", "-LN", "-SP")
VARIANT_SUFFIX_PATTERN = "(" + "|".join(VARIANT_SUFFIXES) + ")$"

# Substrings that mark service codes (freight, maintenance, design) rather than goods.
SERVICE_MARKERS = ("FLETE", "MANTENIMIENTO", "DF-DISEÑO", "DISEÑO")
SERVICE_PATTERN = "|".join(SERVICE_MARKERS)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs and non-breaking spaces too)."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def nonempty(c: Column | str) -> Column:
    """The value, or NULL when it is NULL or the empty string."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def trimmed_key(c: Column | str) -> Column:
    """Item key of the rankings and stock reports: stripped, then upper-cased."""
    return F.upper(strip_ws(c))


def alnum_key(c: Column | str) -> Column:
    """Item key of the reconciliation reports: upper-cased, only A-Z and 0-9 kept.

    Accented letters and Ñ are deleted as well, as are blanks and hyphens.
    """
    return F.regexp_replace(F.upper(_col(c)), "[^A-Z0-9]", "")


def base_code(trimmed: Column | str) -> Column:
    """Remove one trailing variant suffix from an already trimmed, upper-cased key."""
    return F.regexp_replace(_col(trimmed), VARIANT_SUFFIX_PATTERN, "")


def base_alnum(raw: Column | str) -> Column:
    """Alphanumeric form of the base code of a raw code."""
    return alnum_key(base_code(trimmed_key(raw)))


def is_service(key: Column | str) -> Column:
    """True when a trimmed key names a service; False for a NULL key."""
    return F.coalesce(_col(key).rlike(SERVICE_PATTERN), F.lit(False))


def normalize_header(c: Column | str) -> Column:
    """Header name: stripped, upper-cased, non-breaking spaces deleted anywhere."""
    return F.regexp_replace(F.upper(strip_ws(c)), " ", "")
