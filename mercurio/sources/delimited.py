"""Delimited price-list files of unknown delimiter, stored one text line per row.

Each file's delimiter is chosen from its header line (the most frequent of ``,``, ``;``,
tab and ``|``), then every line is split outside double quotes with built-in regular
expressions, so files of any dialect mix are split in one distributed pass.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercurio.functions import nonempty, normalize_header
from mercurio.operators import bounded_broadcast
from mercurio.operators.current import discard, materialize
from mercurio.sources.load_log import LoadLog
from mercurio.sources.sheets import CODE_SYNONYMS, DESCRIPTION_SYNONYMS, PRICE_SYNONYMS

# Candidate delimiters, in the order that breaks ties.
DELIMITERS = (",", ";", "\t", "|")

# Splits at a delimiter followed by an even number of double quotes up to the end of the
# line, i.e. a delimiter outside quoted fields.
_OUTSIDE_QUOTES = '(?=(?:[^"]*"[^"]*")*[^"]*$)'

FILE_BROADCAST_MAX_ROWS = 1_000_000


def _split(line: F.Column, delimiter: F.Column) -> F.Column:
    """Fields of ``line`` at ``delimiter`` outside quotes (one field if no delimiter)."""
    out = F.array(line)
    for d in DELIMITERS:
        pattern = ("\\" + d if d in "|" else d) + _OUTSIDE_QUOTES
        out = F.when(delimiter == d, F.split(line, pattern, -1)).otherwise(out)
    return out


def _unquote(field: F.Column) -> F.Column:
    """Remove enclosing double quotes; a doubled quote inside stands for one quote."""
    quoted = field.rlike('^".*"$') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.regexp_replace(field, '^"|"$', ""), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def file_delimiters(lines: DataFrame) -> DataFrame:
    """Per file: header fields and the chosen delimiter (NULL when none occurs)."""
    header = lines.where(F.col("line_no") == 1).select(
        "file", F.regexp_replace("line", r"^\x{FEFF}", "").alias("header_line"))
    counts = [(F.length("header_line") - F.length(F.regexp_replace("header_line", "\\" + d if d == "|" else d, "")))
              for d in DELIMITERS]
    best = F.greatest(*counts)
    choice = F.lit(None).cast("string")
    for d, c in reversed(list(zip(DELIMITERS, counts))):
        choice = F.when((c == best) & (best > 0), F.lit(d)).otherwise(choice)
    with_delim = header.withColumn("delimiter", choice)
    fields = F.transform(_split(F.col("header_line"), F.col("delimiter")), _unquote)
    return with_delim.select("file", "delimiter", fields.alias("header_fields"))


def price_file_roles(lines: DataFrame) -> DataFrame:
    """Per file: its delimiter, header and the position of the code, price and description field.

    A header equal to a synonym wins over one that contains it, and the leftmost over others.
    """
    per_file = file_delimiters(lines)
    names = F.transform("header_fields", lambda field: normalize_header(field))

    def place(synonyms: tuple[str, ...]) -> F.Column:
        equal = F.transform("_names", lambda name: name.isin(list(synonyms)))
        part = F.transform("_names", lambda name: reduce(or_, [F.contains(name, F.lit(s)) for s in synonyms]))
        return F.coalesce(*[F.nullif(F.array_position(found, True), F.lit(0)) for found in (equal, part)]).cast("int")

    return per_file.withColumn("_names", names).select(
        "file", "delimiter", "header_fields", place(CODE_SYNONYMS).alias("code_at"), place(PRICE_SYNONYMS).alias("price_at"),
        place(DESCRIPTION_SYNONYMS).alias("description_at"))


def price_file_rows(lines: DataFrame, roles: DataFrame) -> DataFrame:
    """``(file, line_no, item, description, price_text)`` of every non-empty line below a header with a code column.

    Fields are unchanged; absent and empty ones are NULL. ``roles`` is from :func:`price_file_roles`.
    """
    body = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    known = bounded_broadcast(roles.where(F.col("code_at").isNotNull()).drop("header_fields"), FILE_BROADCAST_MAX_ROWS)
    fields = body.join(known, "file").withColumn("_fields", _split(F.col("line"), F.col("delimiter")))

    def field(place: str) -> F.Column:
        return nonempty(_unquote(F.try_element_at("_fields", F.col(place))))

    return fields.select("file", "line_no", field("code_at").alias("item"), field("description_at").alias("description"),
                         field("price_at").alias("price_text"))


def file_lines(texts: DataFrame) -> DataFrame:
    """``(file, line_no, line)`` of whole texts (``file``, ``text``), numbered from 1."""
    return texts.select("file", F.posexplode(F.split("text", "\n")).alias("_at", "line")).select(
        "file", (F.col("_at") + 1).cast("long").alias("line_no"), F.regexp_replace("line", "\r$", "").alias("line"))


def load_price_files(texts: DataFrame, folder: str) -> None:
    """Load price files (``file``, ``text``) into the tables ``rows`` and ``rejects`` under ``folder``.

    A known file is skipped and a changed one replaces its rows. Files without a code column are
    recorded in ``rejects`` with their header. Read both tables through :func:`price_file_log`.
    """
    log = price_file_log(texts.sparkSession, folder)
    new = materialize(log.pending(texts.select("file", F.sha2("text", 256).alias("fingerprint"))))
    if not new.isEmpty():
        lines = file_lines(texts.join(bounded_broadcast(new.select("file"), FILE_BROADCAST_MAX_ROWS), "file", "left_semi"))
        roles = price_file_roles(lines)
        rejects = roles.where(F.col("code_at").isNull()).select("file", "header_fields")
        log.add(new, {f"{folder}/rows": price_file_rows(lines, roles), f"{folder}/rejects": rejects})
    discard(new)


def price_file_log(spark: SparkSession, folder: str) -> LoadLog:
    return LoadLog(spark, f"{folder}/loads")


def delimited_scan(lines: DataFrame) -> DataFrame:
    """One row per field of each non-empty line after the header: position, header, value."""
    per_file = bounded_broadcast(file_delimiters(lines), FILE_BROADCAST_MAX_ROWS)
    # A file without a line 1 has no header and no delimiter: each line is one field.
    body = lines.where((F.col("line_no") > 1) & (F.col("line") != "")).join(per_file, "file", "left")
    fields = body.select("file", "line_no", "header_fields",
                         F.posexplode(_split(F.col("line"), F.col("delimiter"))).alias("pos", "raw"))
    return fields.select(
        "file", "line_no", (F.col("pos") + 1).cast("int").alias("col_no"),
        F.try_element_at("header_fields", F.col("pos") + 1).alias("header"),
        _unquote(F.col("raw")).alias("value"))
