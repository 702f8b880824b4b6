"""Reading numbers typed as text, the ways the business files write them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from mercurio.functions.text import strip_ws

# An optional minus, ASCII digits, and optionally a point followed by digits.
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"

PRICE = DecimalType(18, 4)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_plain_number(c: Column | str, to: DataType | str) -> Column:
    """Cast text of the form ``-123.45`` to ``to``; anything else (or overflow) is NULL."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast(to))


def read_cell_number(c: Column | str, to: DataType | str) -> Column:
    """A workbook cell read as a plain number after stripping outer whitespace."""
    return read_plain_number(strip_ws(c), to)


def clean_price(c: Column | str) -> Column:
    """Lenient price: keep digits, ',', '.', '-', make ',' a point, read as plain decimal.

    ``'$ 99,50'`` gives 99.5 and ``'12.500'`` gives 12.5; ``'$ 1.234,56'`` has two points
    once cleaned and gives NULL.
    """
    kept = F.regexp_replace(_col(c), r"[^0-9,.\-]", "")
    return read_plain_number(F.translate(kept, ",", "."), PRICE)


def comma_price(c: Column | str) -> Column:
    """Thousands-point, decimal-comma price as a double: ``'1.234,56'`` gives 1234.56.

    The text is stripped, every '.' is deleted and ',' becomes the decimal point; text
    that is then not a plain number (for instance ``'1,2,3'`` or anything with '$')
    gives NULL.
    """
    s = F.translate(F.regexp_replace(strip_ws(c), r"\.", ""), ",", ".")
    return read_plain_number(s, "double")


def digits_price(c: Column | str) -> Column:
    """Price captured from a price-list text line (digits, points, commas) as a double."""
    s = F.translate(F.regexp_replace(_col(c), r"\.", ""), ",", ".")
    return read_plain_number(s, "double")


def truncate_long(c: Column | str) -> Column:
    """Truncate toward zero to a long; NULL, and a value beyond the long range, give NULL."""
    return _col(c).try_cast("long")
