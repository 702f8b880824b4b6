"""Exact duplicates against a plain grouping in Python."""

import hashlib

from pyspark.sql import functions as F

from mercurio.llm.exact_dedup import drop_exact_duplicates, exact_duplicates


def plain(rows):
    bodies = [(i, t or "", "".join(c for c in t or "" if c not in " \t\n\x0b\x0c\r")) for i, t in rows]
    out = []
    for i, _, body in bodies:
        same = [(-len(t), j) for j, t, b in bodies if b == body]
        keep = min(same)[1]
        out.append((i, keep, len(same), i == keep, hashlib.sha256(body.encode()).hexdigest()))
    return sorted(out)


def test_groups_equal_a_plain_grouping(spark):
    texts = ["a b", "ab", "a\nb ", "ab ", "AB", None, "", " \t", "é", "é", "x" * 200_000, "x" * 200_000 + " ",
             "a b"] + ["copy of one text"] * 300 + ["one opening of many characters " + str(i) for i in range(50)]
    rows = list(enumerate(texts))
    df = spark.createDataFrame([(t, "body", i, 1, i) for i, t in rows],
                               "text string, body string, doc_id long, size int, dropped long")
    assert sorted(tuple(r) for r in exact_duplicates(df).collect()) == plain(rows)
    left = drop_exact_duplicates(df)
    assert left.columns == df.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted({r[1] for r in plain(rows)})


def test_ties_repeated_rows_and_empty_tables(spark):
    df = spark.createDataFrame([(7, "a b"), (7, "a b"), (3, "b a"), (2, "ba "), (None, "ba ")], "doc_id long, text string")
    got = sorted((tuple(r)[:4] for r in exact_duplicates(df).collect()), key=str)
    assert got == sorted([(7, 7, 2, True), (7, 7, 2, True), (3, 2, 3, False), (2, 2, 3, True),
                          (None, 2, 3, False)], key=str)
    assert exact_duplicates(df.limit(0)).collect() == []


def test_copies_of_one_text_are_joined_in_several_tasks(spark):
    """Half of all rows hold one text; the rows that come back must not share one partition."""
    df = spark.range(2_000).selectExpr("id AS doc_id", "if(id % 2 = 0, 'one text', concat('text ', id)) AS text")
    settings = {name: spark.conf.get(name) for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        copies = exact_duplicates(df).where("group_size = 1000").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in settings.items():
            spark.conf.set(name, value)
    assert sum(r["count"] for r in copies) == 1000 and len(copies) > 4
