"""Byte-level BPE encoding and decoding with an index of pair occurrences.

The vocabulary and merge ranks come from a tokenizer file; nothing is trained here. A text is
cut into words by the file's split rule. The words that a batch brings for the first time are laid
out as one row of symbols, and an index maps every pair of neighbouring symbols to all its
positions. The pairs that have a rank are taken in ascending order of rank: all positions of the
pair are merged, and the lists of the pairs beside them are updated. So a pair that many words
share is looked up once for all of them. Ids of known words are kept up to
``MAX_KNOWN_WORDS`` per worker, which bounds memory and never changes a result.

Null and empty texts have no ids and decode to the empty text. Special tokens that a text spells
out become their single id, as the file says. Rows that repeat are each returned; an empty
table gives no rows.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKENIZER_FILE = "byte_bpe_50k.json"
MAX_KNOWN_WORDS = 400_000
WORDS_AT_ONCE = 50_000
# Characters whose class is the same in every Unicode version; with others, the tokenizers library splits.
COMMON = "\x00-\u024f\u2000-\u206f\u4e00-\u9fa5"
UNCOMMON = re.compile(f"[^{COMMON}]")

_BITS = 20           # enough for the ids of any vocabulary
_MASK = (1 << _BITS) - 1
_GAP, _TAKEN = -1, -2  # between words; right half of a merged pair


def default_tokenizer_path() -> str:
    """The byte-level tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabularies: printable bytes stand for
    themselves, the others take the letters from U+0100 on, in order."""
    spare = iter(range(256, 512))
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


def common_split() -> re.Pattern:
    """The split rule of byte-level tokenizers for common characters, with their classes written out.

    Letters, contractions, digits or other signs, all but contractions with one space before them,
    then white space. Letters come first because most words begin with one; no other part does.
    """
    import regex

    common = "".join(filter(re.compile(f"[{COMMON}]").match, map(chr, range(0x10000))))

    def ranges(kind: str) -> str:
        return "".join(f"\\U{ord(run[0]):08x}-\\U{ord(run[-1]):08x}" for found in regex.findall(f"{kind}+", common)
                       for run in _consecutive(found))
    letter, digit, space = map(ranges, (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(f" ?[{letter}]+|'(?:s|t|re|ve|m|ll|d)| ?[{digit}]+| ?[^{space}{letter}{digit}]+|[{space}]+(?![^{space}])|[{space}]+")


def _consecutive(letters: str) -> Iterator[str]:
    """``letters``, in order, cut where a character between two neighbours is missing."""
    start = 0
    for at in range(1, len(letters) + 1):
        if at == len(letters) or ord(letters[at]) != ord(letters[at - 1]) + 1:
            yield letters[start:at]
            start = at


class ByteBpe:
    """Encoder and decoder for one tokenizer file."""

    def __init__(self, path: str):
        import regex

        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        vocabulary = stored["model"]["vocab"]
        letters = byte_letters()
        self.byte_ids = [vocabulary[letter] for letter in letters]
        # A pair is one number, left id before right id; its value is its rank before the merged id.
        self.merges: dict[int, int] = {}
        for rank, merge in enumerate(stored["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.merges[vocabulary[left] << _BITS | vocabulary[right]] = rank << _BITS | vocabulary[left + right]
        value = {letter: bytes([b]) for b, letter in enumerate(letters)}
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.token_bytes = {i: b"".join(value.get(c, c.encode()) for c in token) for token, i in vocabulary.items()}
        self.token_bytes |= {i: token.encode() for token, i in self.special.items()}
        self.bytes_by_id = pa.array([self.token_bytes.get(i) for i in range(max(self.token_bytes) + 1)], pa.large_binary())
        self.path = path
        self.split_common = common_split().findall
        self.by_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}

    @functools.cached_property
    def library_split(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path).pre_tokenizer.pre_tokenize_str

    def split(self, text: str) -> list[str]:
        """Words of a text, as the file's rule cuts them."""
        if not UNCOMMON.search(text):
            return self.split_common(text)
        return [text[start:end] for _, (start, end) in self.library_split(text)]

    def merge_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, four bytes each, by one pass over the ranks active in them."""
        byte_ids, merges = self.byte_ids, self.merges
        symbols, starts = [], []
        for word in words:
            starts.append(len(symbols))
            symbols += [byte_ids[b] for b in word.encode()]
            symbols.append(_GAP)
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols)))
        places: dict[int, list[int]] = {}
        for at, pair in enumerate([left << _BITS | right for left, right in zip(symbols, symbols[1:])]):
            if pair in merges:
                places.setdefault(pair, []).append(at)
        active = [merges[pair] << 2 * _BITS | pair for pair in places]
        heapq.heapify(active)
        while active:
            first = heapq.heappop(active)
            left, right, merged = first >> _BITS & _MASK, first & _MASK, first >> 2 * _BITS & _MASK
            spots = places.pop(left << _BITS | right)
            for at in sorted(spots) if left == right else spots:
                other = after[at]
                if symbols[at] != left or symbols[other] != right:
                    continue  # an earlier merge took one of the two
                symbols[at] = merged
                symbols[other] = _TAKEN
                follower = after[at] = after[other]
                before[follower] = at
                previous = before[at]
                for spot, pair in ((previous, symbols[previous] << _BITS | merged), (at, merged << _BITS | symbols[follower])):
                    if pair in merges:
                        if pair in places:
                            places[pair].append(spot)
                        else:
                            places[pair] = [spot]
                            heapq.heappush(active, merges[pair] << 2 * _BITS | pair)
        flat = np.array(symbols)
        kept = flat >= 0
        ends = np.concatenate([[0], np.cumsum(kept)])[[*starts, len(flat)]] * 4
        ids = flat[kept].astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())]

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        known = self.known
        if len(known) >= MAX_KNOWN_WORDS:
            known.clear()
        cut = []
        for text in texts:
            words: list[str] = []
            parts = [text or ""] if not text or not any(s in text for s in self.special) else self.by_special.split(text)
            for number, part in enumerate(parts):
                if number % 2:
                    known[part + "\0special"] = np.array([self.special[part]], "<u4").tobytes()
                    words.append(part + "\0special")
                else:
                    words += self.split(part)
            cut.append(words)
        new = list(set(itertools.chain.from_iterable(cut)).difference(known))
        for at in range(0, len(new), WORDS_AT_ONCE):
            some = new[at:at + WORDS_AT_ONCE]
            known.update(zip(some, self.merge_words(some)))
        return [b"".join(map(known.__getitem__, words)) for words in cut]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of the ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")

    def decode_all(self, lists: pa.ListArray) -> list[str]:
        """The text of each list of ids (null: empty), as :meth:`decode` gives it."""
        found = self.bytes_by_id.take(lists.flatten())
        if found.null_count:
            raise KeyError("an id is null or not in the vocabulary")
        ends = np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()])
        _, offsets, data = found.buffers()
        places = np.frombuffer(offsets, np.int64)[found.offset:][ends].tolist()
        return [str(data[a:b], "utf-8", "replace") for a, b in zip(places, places[1:])] if data else [""] * len(lists)


@functools.cache
def worker_bpe(path: str) -> ByteBpe:
    """The encoder of this worker process; tasks that follow each other share its words."""
    return ByteBpe(path)


TEXTS_AT_ONCE = 1000


def _encode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = worker_bpe(path)
        for whole in batches:
            for at in range(0, len(whole), TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                ids = bpe.encode(t.as_py() for t in batch.column(1))
                ends = np.cumsum([0] + [len(x) // 4 for x in ids]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), np.int32))
                yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(pa.array(ends), values)], ["doc_id", "ids"])
    return run


def _decode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = worker_bpe(path)
        for whole in batches:
            for at in range(0, len(whole), TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                columns = [pa.array(bpe.decode_all(batch.column("ids")), pa.string()) if name == "decoded" else batch.column(name)
                           for name in (*batch.schema.names, "decoded")]
                yield pa.record_batch(columns, [*batch.schema.names, "decoded"])
    return run


def bpe_encode(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """``(doc_id, ids array<int>)`` of every whole text."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_encode(tokenizer_path or default_tokenizer_path()), f"doc_id {id_type}, ids array<int>")


def bpe_decode(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``encoded`` (with ``ids array<int>``; null decodes to the empty text) plus ``decoded``."""
    schema = encoded.drop("decoded").schema.add("decoded", "string")
    return encoded.drop("decoded").mapInArrow(_decode(tokenizer_path or default_tokenizer_path()), schema)
