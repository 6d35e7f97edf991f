"""Token ids of texts for a tokenizer that drops white space, with the ids of known words kept."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

# ASCII marks that may follow a word's letters; the tokenizer always separates the two.
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and b != ord("'"))


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    visible = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()]
    hidden = {b: 256 + n for n, b in enumerate(sorted(set(range(256)) - set(visible)))}
    return [chr(hidden.get(b, b)) for b in range(256)]


class WordTokenizer(dict):
    """Maps words (UTF-8) to their ids as little-endian unsigned 32-bit numbers.

    Splitting at ASCII white space and tokenising each word by itself gives the ids
    of the whole text, since such a tokenizer never joins words.  About ``most_words``
    words are kept, for as long as the process lives: when half of them are new, those
    not used since the last time are forgotten.
    """

    def __init__(self, definition: str, most_words: int = 250_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.spell = self.tokenizer.model.tokenize
        self.table = dict(enumerate(byte_characters()))
        self.packed = [n.to_bytes(4, "little") for n in range(max(self.tokenizer.get_vocab().values()) + 1)]
        self.most_words = most_words
        self.older: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        if word in self.older:
            self[word] = found = self.older[word]
            return found
        letters = word.rstrip(_MARKS)
        if letters.isalpha():  # of ASCII only, which stand for themselves in the vocabulary
            found = self[letters] + self[word[len(letters):]] if len(letters) < len(word) else self._ids(word.lower().decode())
        else:
            found = self._other(word, letters.decode(), word[len(letters):])
        self[word] = found
        return found

    def _other(self, word: bytes, letters: str, marks: bytes) -> bytes:
        if letters.isalpha() and marks:
            return self[letters.encode()] + self[marks]
        if letters.isalpha() and max(letters) < "ɐ" and "İ" not in letters:
            return self._ids(letters.lower().encode().decode("latin-1").translate(self.table))
        return np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _ids(self, characters: str) -> bytes:
        """Ids of letters that need no normalising, straight from the model."""
        return b"".join([self.packed[t.id] for t in self.spell(characters)])

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text, one text at a time."""
        for text in texts:
            if len(self) > self.most_words // 2:
                self.older = dict(self)
                self.clear()
            data = (text or "").encode("utf-8", "replace")
            # Special tokens are spelled in lower case only, so a text that may hold them keeps its case.
            words = (data if b"<|" in data else data.lower()).split()
            yield b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this process, so that the tasks it runs share the words they know."""
    return WordTokenizer(definition)
