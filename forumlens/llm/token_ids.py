"""Token ids of whole texts, by the ``tokenizers`` library, with a cache of words.

The vocabulary used here splits lower-cased text into runs of letters, single digits and runs
of other signs, and merges bytes only inside such a piece. The ids of a text are therefore
the ids of its words in order, and each distinct piece needs the library's merge model only
once. Words with characters beyond Latin Extended-A take the library's full pipeline.
"""

from __future__ import annotations

import os
import re
from array import array

VOCABULARY = "word_bpe_49k.json"
END_ID = 2
#: Words and pieces kept by one task, some 200 bytes each, and the longest word kept. A full cache
#: starts anew, and callers empty it when their task ends.
CACHE_ENTRIES = 400_000
CACHED_LETTERS = 64
#: White space and letters whose lower case and composed form do not depend on neighbours.
_PLAIN = re.compile("[\t-\r !-~\xa1-įı-ſ]*")
_LETTERS = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-ſ"
_DIGITS = "0-9\xb2\xb3\xb9\xbc-\xbe"
_PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_DIGITS}]|[^\\s{_LETTERS}{_DIGITS}]+")
_CONTROLS = re.compile("[\x1c-\x1f]")
_encoders: dict[str, WordEncoder] = {}


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable Latin-1
    characters stand for themselves, the others follow from code point 256 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return {b: chr(b) if b in own else chr(next(rest)) for b in range(256)}


class _Pieces(dict):
    """Ids by piece; a new piece goes through the merge model."""

    def __init__(self, tokenizer):
        self.tokenize = tokenizer.model.tokenize
        self.letters = _byte_letters()

    def __missing__(self, piece: str) -> bytes:
        mapped = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
        ids = array("I", [t.id for t in self.tokenize(mapped)]).tobytes()
        if len(piece) <= CACHED_LETTERS:
            self[piece] = ids
        return ids


class _Words(dict):
    """Ids by word, white space excluded."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.pieces = _Pieces(tokenizer)

    def __missing__(self, word: str) -> bytes:
        if "<|" not in word and _PLAIN.fullmatch(word):
            ids = b"".join([self.pieces[p] for p in _PIECES.findall(word.lower())])
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) <= CACHED_LETTERS:
            self[word] = ids
        return ids


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids; ``path`` is the vocabulary file."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words = _Words(self.tokenizer)

    def forget(self) -> None:
        """Empty the caches, which live as long as the Python worker otherwise."""
        self.words.clear()
        self.words.pieces.clear()

    def encode(self, text: str | None) -> bytes:
        """The ids of one text; a null text has none."""
        if not text:
            return b""
        for cache in (self.words, self.words.pieces):
            if len(cache) > CACHE_ENTRIES:
                self.forget()
        # str.split also cuts at four control characters that the vocabulary keeps.
        words = re.split("[ \t\r\n]+", text) if _CONTROLS.search(text) else text.split()
        return b"".join(map(self.words.__getitem__, words))


def encoder(path: str) -> WordEncoder:
    """The encoder of this Python process for a vocabulary file, made at first use."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)
