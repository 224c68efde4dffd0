"""Token ids of whole texts, remembering words already encoded.

A word-level vocabulary never merges across white space, so a text's ids are the
ids of its words in order.  Most words of a corpus repeat; each worker keeps the
ids of the words it has seen and asks the tokenizer only for new ones.  Words of
ASCII and Latin-1 letters go straight to the vocabulary's merge model; any other
word takes the tokenizer's full path of normalising and splitting.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from tokenizers import Tokenizer

from landfall.llm.memory import keep

#: Words remembered before those not met again are forgotten: about 200 bytes each, twice.
REMEMBERED = 400_000
#: Characters encoded at once, so that one very long text needs no more memory than many short ones.
SEGMENT = 1 << 20

_PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
# How the vocabulary divides a lower-case plain word.
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


class WordTokenizer:
    """Encodes texts with a word-level vocabulary file (lower case, white space dropped)."""

    def __init__(self, path: str, remembered: int = REMEMBERED):
        self.remembered = remembered
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._letters: dict[int, str] = {}
        for c in map(chr, (*range(0x21, 0x7F), *range(0xC0, 0x100))):
            parts = self._tokenizer.pre_tokenizer.pre_tokenize_str(c)
            self._letters[ord(c)] = "".join(p for p, _ in parts)
        self._words: dict[str, bytes] = {}
        self._parts: dict[str, bytes] = {}
        self._older_words: dict[str, bytes] = {}
        self._older_parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        ids = self._parts.get(part)
        if ids is None:
            ids = self._older_parts.get(part)
            if ids is None:
                found = self._model.tokenize(part.translate(self._letters))
                ids = np.array([t.id for t in found], "<u4").tobytes()
            self._parts[part] = ids
        return ids

    def _word(self, word: str) -> bytes:
        if _PLAIN.fullmatch(word) and "<|" not in word:
            return b"".join(map(self._part, _PARTS.findall(word.lower())))
        return np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _segments(self, text: str) -> Iterator[str]:
        start = 0
        while len(text) - start > SEGMENT:
            end = text.find(" ", start + SEGMENT)
            if end < 0:
                break
            yield text[start:end]
            start = end + 1
        yield text[start:]

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        out = []
        for segment in self._segments(text):
            words = segment.replace("\n", " ").split(" ")
            if len(self._words) > self.remembered:
                self._older_words, self._words = self._words, {}
                self._older_parts, self._parts = self._parts, {}
            known, older = self._words, self._older_words
            for word in set(words).difference(known):
                ids = older.get(word)
                known[word] = self._word(word) if ids is None else ids
            out.append(b"".join(map(known.__getitem__, words)))
        return b"".join(out)


def word_tokenizer(path: str, remembered: int = REMEMBERED) -> WordTokenizer:
    """The worker's tokenizer for a vocabulary file, loaded once for the steps that use it."""
    tokenizer = keep(("tokenizer", path), lambda: WordTokenizer(path))
    tokenizer.remembered = remembered
    return tokenizer
