"""DuckDB SQL fragments that state report results independently of the DataFrame plans.

They are used to check the DataFrame plans against an independent engine; each report
module keeps its full statement as a top-level constant next to its code.
"""

# Unicode whitespace class (see mercurio.functions.text).
WS = r"[\t\n\x0B\f\r\x85\p{Z}]"

# The current invoice lines: newest load of each workbook, each stored row once.
CURRENT_LINES = """
lines AS (
  SELECT DISTINCT l.*
  FROM invoice_lines l
  JOIN (SELECT source_file, max(loaded_at) AS newest FROM invoice_lines GROUP BY source_file) n
    ON l.source_file = n.source_file AND l.loaded_at = n.newest
)"""


def trimmed_key(c: str) -> str:
    """SQL for the trimmed, upper-cased key of column ``c``."""
    return f"upper(regexp_replace({c}, '^{WS}+|{WS}+$', '', 'g'))"


def strip_ws(c: str) -> str:
    return f"regexp_replace({c}, '^{WS}+|{WS}+$', '', 'g')"


def alnum_key(c: str) -> str:
    return f"regexp_replace(upper({c}), '[^A-Z0-9]', '', 'g')"


def clean_price(c: str) -> str:
    """SQL for the lenient list price of a price text (decimal(18,4) or NULL)."""
    kept = f"replace(regexp_replace({c}, '[^0-9,.\\-]', '', 'g'), ',', '.')"
    return (f"CASE WHEN regexp_matches({kept}, '^-?[0-9]+(\\.[0-9]+)?$') "
            f"THEN TRY_CAST({kept} AS DECIMAL(18,4)) END")


def plain_number(c: str, to: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '^-?[0-9]+(\\.[0-9]+)?$') THEN TRY_CAST({c} AS {to}) END"
