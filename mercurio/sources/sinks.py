"""Writing report results: Parquet for downstream jobs, CSV with a header for people.

An empty result still produces a readable output: Spark's first task always writes a
file, with the schema in its Parquet footer or the header line of its CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def write_report(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> int:
    """Write one named result to ``path`` as ``fmt`` ("parquet" or "csv"); returns its row count.

    The rows are counted while they are written, so the result is computed once and not read
    back. By default an existing output is never replaced; pass ``mode="overwrite"`` to
    replace a result this job wrote before.
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unsupported report format {fmt!r}")
    written = Observation()
    writer = df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if fmt == "csv":
        writer.option("header", "true").csv(path)
    else:
        writer.parquet(path)
    return written.get["rows"]
