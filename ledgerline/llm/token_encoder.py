"""Exact tokenization with a memo of words.

A byte-pair tokenizer never merges across the white space between two words,
so a text can be cut there and each piece encoded on its own. Natural text
repeats most of its words, so remembering the ids of a piece saves nearly all
of the work. The results are those of encoding the whole text at once, special
strings included; tokenizers for which the cut isn't known to be safe get whole
texts.
"""

from __future__ import annotations

import re
from functools import lru_cache
from struct import pack

import numpy as np

#: Pieces kept per Python worker before the memo starts anew (about 250 MB).
MEMO_PIECES = 1_500_000

#: Latin letters whose lower case is one letter too.
LETTER = "[A-Za-zÀ-ÖØ-öø-įı-ɏ]"
MARK = r"[.,!*#$%&;:?]"
#: A space that stands alone between two words.
BOUNDARY = re.compile(r"(?<=\S) (?=\S)")
#: White space for Python, but not for tokenizers.
SEPARATORS = re.compile(r"[\x1c-\x1f]")
#: Finer pieces of one word with its line breaks: letters and a run of marks
#: are separate for the tokenizer too, unless an apostrophe or other sign joins them.
PIECE = re.compile(rf" ?{LETTER}+(?=[{MARK[1:-1]}\n]|$)|{MARK}+(?=\n|$)|\n(?=\S)|\s?\S+|\s+(?!\S)|\s")
WORD = re.compile(rf" ?{LETTER}+")
WORD_AND_MARKS = re.compile(rf"({LETTER}+)({MARK}*)")


def words(text: str) -> list[str]:
    """``text`` cut before every lone space; joining the pieces gives it back."""
    first, *rest = BOUNDARY.split(text)
    return [first, *[" " + w for w in rest]]


class Uncut(Exception):
    """A text has white space or special strings beside which it can't be cut at every space."""


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in kept]
    return {b: chr(b) for b in kept} | {b: chr(256 + k) for k, b in enumerate(others)}


class Encoder(dict):
    """Maps a word that follows a space to its ids, as bytes of little-endian unsigned
    32-bit integers; ``encode`` does a whole text."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.letters = byte_letters()
        self.parts: dict[str, bytes] = {}
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        seen = self._as_seen(" Aé")
        self.safe = seen in ([" Aé"], ["aé"])
        self.folds = seen == ["aé"]

    def _as_seen(self, text: str) -> list[str]:
        """The words that reach the vocabulary, in plain letters."""
        t = self.tokenizer
        if t.normalizer:
            text = t.normalizer.normalize_str(text)
        back = {c: b for b, c in self.letters.items()}
        cut = t.pre_tokenizer.pre_tokenize_str(text) if t.pre_tokenizer else []
        return [bytes(back.get(c, 63) for c in w).decode(errors="replace") for w, _ in cut]

    def __missing__(self, word: str) -> bytes:
        if plain := WORD_AND_MARKS.fullmatch(word):
            ids = self._join([" " + plain[1], plain[2]] if plain[2] else [" " + plain[1]])
        elif not word or word[-1].isspace() or not self.can_cut(word):
            raise Uncut
        else:
            ids = self.piece(" " + word)
        self[word] = ids
        return ids

    def piece(self, text: str) -> bytes:
        """The ids of a piece between two boundaries."""
        return self._join(PIECE.findall(text))

    def _join(self, parts: list[str]) -> bytes:
        known = self.parts
        return b"".join([known[p] if p in known else self._part(p) for p in parts])

    def _part(self, part: str) -> bytes:
        if WORD.fullmatch(part):
            word = part.lstrip(" ").lower() if self.folds else part
            if word.isascii():  # all but the space stand for themselves
                word = word.replace(" ", self.letters[32])
            else:
                word = word.encode().decode("latin-1").translate(self.letters)
            tokens = self.tokenizer.model.tokenize(word)
            ids = pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        else:
            ids = self.whole(part)
        self.parts[part] = ids
        return ids

    def can_cut(self, text: str) -> bool:
        """False for texts with special strings or separators, which change how
        the white space beside them is read."""
        return self.safe and not SEPARATORS.search(text) and not any(t in text for t in self.added)

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """All ids of ``text``; none for null or empty text."""
        if not text:
            return b""
        if len(self) + len(self.parts) > MEMO_PIECES:
            self.clear()
            self.parts.clear()
        if self.safe:
            first, *rest = text.split(" ")
            try:
                if first and not first[-1].isspace() and self.can_cut(first):
                    return self.piece(first) + b"".join(map(self.__getitem__, rest))
            except Uncut:
                pass
        if not self.can_cut(text):
            return self.whole(text)
        return b"".join(map(self.piece, words(text)))


@lru_cache(maxsize=4)
def encoder(path: str) -> Encoder:
    """One encoder per Python worker and file, kept from task to task."""
    return Encoder(path)
