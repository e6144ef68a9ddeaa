"""Token ids of whole texts from a tokenizer file, one word at a time.

The tokenizer reads each white-space separated word on its own, so a word's
ids do not depend on its neighbours.  Each worker keeps the ids of the words
it has seen, up to ``REMEMBERED`` of them, and hands only new words to the
tokenizer.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
from tokenizers import Tokenizer

REMEMBERED = 1_500_000
TOGETHER = 100
END_ID = 1

#: Control characters that ``str.split`` takes for white space, unlike tokenizers.
_SEPARATORS = re.compile("[\x1c-\x1f]")

_encoders: dict[str, "WordEncoder"] = {}


def _words(text: str) -> list[str]:
    return re.split("[ \t\n]+", text) if _SEPARATORS.search(text) else text.split()


class WordEncoder:
    """Encodes texts to the bytes of their ids, little-endian, two bytes each."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("token ids of this vocabulary need more than two bytes")
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Encode words in lines of ``TOGETHER``, and cut each line's ids where its words start."""
        lines = [words[i : i + TOGETHER] for i in range(0, len(words), TOGETHER)]
        for line, encoded in zip(lines, self.tokenizer.encode_batch([" ".join(x) for x in lines], add_special_tokens=False)):
            places = np.fromiter((start for start, _ in encoded.offsets), np.int64, len(encoded))
            starts = np.cumsum([0, *(len(word) + 1 for word in line)])
            cuts = (2 * np.searchsorted(places, starts)).tolist()
            ids = np.array(encoded.ids, "<u2").tobytes()
            self.known.update(zip(line, (ids[a:b] for a, b in zip(cuts, cuts[1:]))))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text; the texts' distinct words are looked up together."""
        split = [_words(text) for text in texts]
        new = list(set().union(*split).difference(self.known))
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = list(set().union(*split))
        for at in range(0, len(new), 100 * TOGETHER):
            self._learn(new[at : at + 100 * TOGETHER])
        of = self.known.__getitem__
        for words in split:
            yield b"".join(map(of, words))


def encoder(path: str) -> WordEncoder:
    """The worker's own encoder of a tokenizer file, loaded once."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
