"""Personal data in texts: fixed forms, and identifiers that contexts learned from them reveal.

E-mail addresses, IP addresses, payment cards and phone numbers are found by their form. They
are also the seeds of a bootstrap: the one or two words before a seed are a lexical pattern.
Patterns and the identifiers after them (strings with many digits, seeds included) form a graph
that Spark scores in rounds, until no score moves by ``SETTLED``. An identifier is trusted as far
as its best pattern, seeds fully; a pattern is as good as the share of *all* its occurrences in
the corpus that trusted identifiers follow. So ``phone:`` can become a good pattern and ``the``
cannot. Identifiers after a pattern of ``MIN_CONFIDENCE`` or more are reported with kind ``id``,
whatever their form.

A pattern must precede at least ``MIN_SUPPORT`` seeds, in a corpus of any size. Patterns stay in
Spark tables. Tasks that count their occurrences get a bit map of fixed size, which only lets
through some patterns too many; a join removes those. Up to ``SHARED_PATTERNS`` learned patterns
are sent to the tasks that search texts; more are joined with the words before each identifier.

Null texts count as empty and have no spans. Rows that repeat are each returned; an empty table
gives no rows. Spans are in characters (code points), the end exclusive. Spans of different
kinds may overlap; found identifiers never overlap others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from mercurio.operators.current import discard, materialize

KINDS = ("email", "ip", "card", "phone")
FOUND = "id"
MIN_SUPPORT = 5
MIN_CONFIDENCE = 0.5
SETTLED = 0.01
SHARED_PATTERNS = 200_000
MAP_BITS = 1 << 23
MIN_DIGITS = 5
CONTEXT_CHARS = 80

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# The look-behind keeps long runs of digits linear: a match can only begin where a run begins.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IDENTIFIER = re.compile(r"[0-9][0-9A-Za-z._/@()+-]*+(?:\x20[0-9(][0-9()./-]*+)*+")
_IDENTIFIER_START = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz_-+(/.@")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _luhn(digits: str) -> bool:
    """Whether the check digit is right: every second digit from the right counts double."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def form_spans(text: str | None) -> list[Span]:
    """Spans recognised by form, by kind in the order of ``KINDS``, then by start."""
    if not text:
        return []
    spans = [("email", a, b) for a, b in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


def _identifiers(text: str, taken: list[Span]) -> Iterator[tuple[int, int]]:
    """Strings with at least ``MIN_DIGITS`` digits that overlap no span already found."""
    busy = sorted((a, b) for _, a, b in taken)
    free = number = 0
    for m in _IDENTIFIER.finditer(text):
        start, end = m.span()
        while start > free and text[start - 1] in _IDENTIFIER_START:
            start -= 1
        free = end
        while end > start and text[end - 1] in "./-(+@":
            end -= 1
        while number < len(busy) and busy[number][1] <= start:
            number += 1
        clear = number == len(busy) or busy[number][0] >= end
        if clear and end - start >= MIN_DIGITS and len(_digits(text[start:end])) >= MIN_DIGITS:
            yield start, end


def _words(text: str) -> list[str]:
    """Lower-case words; a colon or an equals sign ends one, as in ``tel:`` and ``key=``."""
    return text.lower().replace(":", ": ").replace("=", "= ").split()


def _patterns_before(text: str, start: int) -> list[str]:
    """The last word before a place, and the last two."""
    context = text[max(0, start - CONTEXT_CHARS):start]
    words = _words(context)[-2:]
    whole = start <= CONTEXT_CHARS or len(_words(context)) > len(words)  # else the first may be cut
    return [] if not words or not whole and len(words) < 2 else [words[-1]] + [" ".join(words)] * (len(words) == 2 and whole)


def _graph(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(pattern, instance, seed, matches) of every identifier with the words before it."""
    for batch in batches:
        edges: Counter = Counter()
        for value in batch.column(0):
            text = value.as_py() or ""
            seeds = form_spans(text)
            for seed, spans in ((True, [s[1:] for s in seeds]), (False, _identifiers(text, seeds))):
                for start, end in spans:
                    for pattern in _patterns_before(text, start):
                        edges[pattern, text[start:end], seed] += 1
        if edges:
            patterns, instances, seed = zip(*edges)
            matches = pa.array(list(edges.values()), pa.int64())
            yield pa.record_batch([pa.array(patterns), pa.array(instances), pa.array(seed), matches],
                                  ["pattern", "instance", "seed", "matches"])


def _bit_map(patterns: DataFrame) -> np.ndarray:
    """``MAP_BITS`` flags, set at the checksum of every pattern; put together by Spark."""
    place = F.crc32(F.col("pattern").cast("binary")) % MAP_BITS
    words = patterns.select(F.floor(place / 32).alias("word"), F.expr("1L").alias("one"), (place % 32).cast("int").alias("bit"))
    rows = words.groupBy("word").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits")).toPandas()
    flags = np.zeros(MAP_BITS // 32, "<u4")
    flags[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return np.unpackbits(flags.view(np.uint8), bitorder="little")


def _occurrences(shared):
    """(pattern, n) over all texts, whatever follows, for patterns that the bit map lets through."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = np.unpackbits(shared.value)

        def passes(pattern: str) -> bool:
            return bool(flags[crc32(pattern.encode()) % MAP_BITS])
        for batch in batches:
            found: Counter = Counter()
            seen, last_words = set(), set()
            for value in batch.column(0):
                words = _words(value.as_py() or "")
                new = set(words) - seen
                seen |= new
                # Whatever precedes enough seeds as two words does so as its last word, too.
                last_words.update(filter(passes, new))
                for at in [i for i, w in enumerate(words) if w in last_words]:
                    found.update({words[at], " ".join(words[max(0, at - 1):at + 1])})
            kept = {p: n for p, n in found.items() if passes(p)}
            yield pa.record_batch([pa.array(list(kept), pa.string()), pa.array(list(kept.values()), pa.int64())], ["pattern", "n"])
    return run


def learn_patterns(docs: DataFrame, text_col: str = "text", min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``(pattern, score)`` of the patterns of at least ``min_confidence``, from all texts; a written table."""
    spark = docs.sparkSession
    texts = docs.select(F.col(text_col).alias("text"))
    edges = materialize(texts.mapInArrow(_graph, "pattern string, instance string, seed boolean, matches long").groupBy(
        "pattern", F.xxhash64("instance").alias("instance")).agg(F.max("seed").alias("seed"), F.sum("matches").alias("matches")))
    frequent = materialize(edges.where("seed").groupBy("pattern").agg(F.sum("matches").alias("support"))
                           .where(F.col("support") >= MIN_SUPPORT).select("pattern"))
    shared = spark.sparkContext.broadcast(np.packbits(_bit_map(frequent)))
    counts = texts.mapInArrow(_occurrences(shared), "pattern string, n long").groupBy("pattern").agg(F.sum("n").alias("n"))
    graph = materialize(edges.join(counts.join(frequent, "pattern", "left_semi"), "pattern"))
    share = F.least(F.lit(1.0), F.sum(F.col("matches") * F.col("trust")) / F.max("n"))
    scores = materialize(graph.withColumn("trust", F.col("seed").cast("double")).groupBy("pattern").agg(share.alias("score")))
    moved = 1.0
    while moved >= SETTLED:  # scores only rise, and not above one
        trust = graph.join(scores, "pattern").groupBy("instance").agg(
            F.when(F.max("seed"), 1.0).otherwise(F.max("score")).alias("trust"))
        better = materialize(graph.join(trust, "instance").groupBy("pattern").agg(share.alias("score")))
        moved = better.join(scores.withColumnRenamed("score", "before"), "pattern").agg(
            F.max(F.col("score") - F.col("before"))).first()[0] or 0.0
        discard(scores)
        scores = better
    learned = materialize(scores.where(F.col("score") >= min_confidence))
    for written in (edges, frequent, graph, scores):
        discard(written)
    return learned


def all_spans(text: str | None, patterns: Collection[str]) -> list[Span]:
    """Spans by form, then identifiers that a learned pattern precedes."""
    spans = form_spans(text)
    if text and patterns:
        spans += [(FOUND, a, b) for a, b in _identifiers(text, spans)
                  if any(p in patterns for p in _patterns_before(text, a))]
    return spans


def _redact(text: str | None, spans: list[Span]) -> str | None:
    if not spans:
        return text
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
_CONTEXT = pa.struct([("pattern", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
_SPANS, _CONTEXTS = (ArrayType(StructType().add(name, "string").add("start", "integer").add("end", "integer"))
                     for name in ("kind", "pattern"))


def _find(patterns: Collection[str]):
    """Adds the spans of the text in the last column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [all_spans(t.as_py(), patterns) for t in batch.column("text")]
            rows = [[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found]
            yield pa.record_batch([batch.column("row"), batch.column("text"), pa.array(rows, pa.list_(_SPAN))],
                                  ["row", "text", "spans"])
    return run


def _find_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the spans by form, and the patterns before every other identifier."""
    for batch in _find(())(batches):
        contexts = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            others = _identifiers(text or "", [(s["kind"], s["start"], s["end"]) for s in spans])
            contexts.append([{"pattern": p, "start": a, "end": b} for a, b in others for p in _patterns_before(text, a)])
        yield batch.append_column("contexts", pa.array(contexts, pa.list_(_CONTEXT)))


def _with_spans(docs: DataFrame, row: Column, text_col: str, shared_patterns: int, redact: bool = False) -> DataFrame:
    """``(row, text, spans)`` of every document; with ``redact``, ``(row, text)`` with the spans replaced.

    Spans are found and replaced in one pass, as a second one would keep another Python process for each task.
    """
    learned = learn_patterns(docs, text_col)
    rows = docs.select(row.alias("row"), F.col(text_col).alias("text"))
    form = StructType(list(rows.schema.fields)).add("spans", _SPANS)
    some = learned.select("pattern").limit(shared_patterns + 1).collect()
    if len(some) <= shared_patterns:
        discard(learned)
        find = _find(frozenset(r["pattern"] for r in some))
        return rows.mapInArrow(lambda batches: _redact_rows(find(batches)), rows.schema) if redact else rows.mapInArrow(find, form)
    # Written once, so that the numbers of the rows are the same on both sides of the join.
    marked = rows.mapInArrow(_find_contexts, StructType(list(form.fields)).add("contexts", _CONTEXTS))
    marked = materialize(marked.withColumn("number", F.monotonically_increasing_id()))
    found = (marked.select("number", F.inline("contexts")).join(learned, "pattern", "left_semi")
             .groupBy("number").agg(F.array_sort(F.collect_set(F.struct(F.lit(FOUND).alias("kind"), "start", "end"))).alias("found")))
    every = F.when(F.col("found").isNull(), F.col("spans")).otherwise(F.concat("spans", "found"))
    spans = marked.join(found, "number", "left").select("row", "text", every.alias("spans"))
    return spans.mapInArrow(_redact_rows, rows.schema) if redact else spans


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shared_patterns: int = SHARED_PATTERNS) -> DataFrame:
    """``(doc_id, spans array<struct<kind, start, end>>)``: by kind (``KINDS``, then ``id``), then start."""
    return _with_spans(docs, F.col(id_col), text_col, shared_patterns).select(F.col("row").alias("doc_id"), "spans")


def _redact_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        clean = [_redact(text, [(s["kind"], s["start"], s["end"]) for s in spans])
                 for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist())]
        yield pa.record_batch([batch.column("row"), pa.array(clean, pa.string())], ["row", "text"])


def redact_personal_data(docs: DataFrame, text_col: str = "text", shared_patterns: int = SHARED_PATTERNS) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, as in ``<EMAIL>``."""
    others = {c: f"c{i}" for i, c in enumerate(docs.columns) if c != text_col}
    row = F.struct(F.lit(0).alias("none"), *[F.col(c).alias(name) for c, name in others.items()])
    clean = _with_spans(docs, row, text_col, shared_patterns, redact=True)
    return clean.select(*[F.col("row")[others[c]].alias(c) if c in others else F.col("text").alias(c) for c in docs.columns])
