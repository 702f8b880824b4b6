"""Code families against a brute-force union-find over the same links."""

import re

from mercurio import jobs
from mercurio.plans import families
from tests.conftest import duckdb_rows

_WS = "\t\n\x0b\x0c\r\x85                 　 "


def _brute_force(raws):
    nodes = {r.strip(_WS).upper() for r in raws if r is not None}
    nodes.discard("")
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    by_key = {}
    for n in nodes:
        by_key.setdefault(re.sub("[^A-Z0-9]", "", n), []).append(n)
    for group in by_key.values():
        for other in group[1:]:
            union(group[0], other)
    for n in nodes:
        b = re.sub("(-C|-N|-D|-LD|-LN|-SP)$", "", n)
        if b != n and b in nodes:
            union(n, b)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    out = {}
    for group in members.values():
        fam = min(group)
        for n in group:
            out[n] = (fam, len(group))
    return out


def test_families_match_union_find(spark, sf_dir):
    _, rows = duckdb_rows(sf_dir, "SELECT item FROM invoice_lines UNION ALL SELECT item FROM stock_rows "
                                  "UNION ALL SELECT item FROM price_rows")
    expected = _brute_force([r[0] for r in rows])
    got = {r.item: (r.family, r.family_size) for r in jobs.code_variant_families(spark, sf_dir).collect()}
    assert got == expected


def test_chains_link_transitively(spark):
    # Made-up codes: a suffix chain, a spelling variant, and an unrelated code.
    df = spark.createDataFrame([("A-C-N",), ("a-c",), ("A",), (" AC ",), ("B-X",), ("",), (None,)], "item string")
    got = {r.item: (r.family, r.family_size) for r in families.code_variant_families(df).collect()}
    assert got == {"A-C-N": ("A", 4), "A-C": ("A", 4), "A": ("A", 4), "AC": ("A", 4), "B-X": ("B-X", 1)}


def test_a_chain_of_a_thousand_suffixes_is_one_family(spark):
    # Made-up codes: each adds one more suffix to the one before.
    codes = spark.range(1000).selectExpr("concat('A', repeat('-C', cast(id as int))) as item")
    got = families.code_variant_families(codes).select("family", "family_size").distinct().collect()
    assert [tuple(r) for r in got] == [("A", 1000)]
