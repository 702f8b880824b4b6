"""Token ids of whole texts from a word-level tokenizer file, with each word encoded once.

The tokenizer drops white space and never joins pieces across it, so the ids of a text are
the ids of its words in a row. Words repeat far more than they differ; each worker keeps the
ids of the words it has met and calls the tokenizers library only for new ones. The table of
known words is emptied when it reaches ``MAX_KNOWN_WORDS``, which bounds a worker's memory
and never changes a result.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

MAX_KNOWN_WORDS = 400_000
TOKENIZER_FILE = "word_bpe_49k.json"

# Letters whose lower case and class do not depend on the Unicode version or on neighbours:
# ASCII and the precomposed letters of Latin-1 (U+00C0 to U+00FF without the two signs).
_SIMPLE = re.compile("[!-~À-ÖØ-öø-ÿ]+")
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


def default_tokenizer_path() -> str:
    """The word tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class _Pieces(dict):
    """Ids of lower-case pieces, each computed by the library's model on first use."""

    def __init__(self, tokenizer):
        super().__init__()
        self.model = tokenizer.model
        self.letters = {}
        self.byte_letters = tokenizer.pre_tokenizer

    def __missing__(self, piece: str) -> bytes:
        if not piece.isascii():
            for letter in piece:
                if letter not in self.letters:
                    self.letters[letter] = self.byte_letters.pre_tokenize_str(letter)[0][0]
            spelled = "".join(map(self.letters.__getitem__, piece))
        else:
            spelled = piece
        ids = array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()
        if len(self) >= MAX_KNOWN_WORDS:
            self.clear()
        self[piece] = ids
        return ids


class WordTokens(dict):
    """Word to its ids as little-endian unsigned 32-bit bytes; call :meth:`encode` for texts."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pieces = _Pieces(self.tokenizer)

    def __missing__(self, word: str) -> bytes:
        if _SIMPLE.fullmatch(word) and "<|" not in word:
            ids = b"".join(map(self.pieces.__getitem__, _PIECES.findall(word.lower())))
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text (null: empty), four bytes each."""
        if not text:
            return b""
        if len(self) >= MAX_KNOWN_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.split(" ") if "\n" not in text else text.replace("\n", " ").split(" ")))


@functools.cache
def worker_tokens(path: str) -> WordTokens:
    """The words that this worker process knows; tasks that follow each other share them."""
    return WordTokens(path)
