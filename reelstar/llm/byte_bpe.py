"""Byte-level BPE: encoding by a transducer, streaming decoding.

A token sequence is the BPE encoding of its bytes exactly if each two
neighbouring tokens are the encoding of theirs.  The merges therefore define a
finite-state transducer that reads bytes and guesses token ends, where a state
is the last token and the bytes since.  It is determinised while it runs: a
state of :class:`Transducer` is the set of guesses that are still possible,
each with the tokens that not all of them share.  Shared tokens are emitted at
once, so the lookahead never exceeds the longest token.  Steps are remembered,
and a step seen before is one dictionary lookup.
"""

from __future__ import annotations

import base64
import codecs
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from reelstar.llm.words import text_slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs that no match of the pattern crosses.  The class is Unicode's white space.
_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_RUN = re.compile(f" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")

REMEMBERED_STEPS = 1_000_000
REMEMBERED_RUNS = 1_000_000

_ROOT = 0
_encodings: dict[tuple[str, str], "ByteBpe"] = {}


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a vocabulary file: a base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


class Transducer:
    """Reads bytes and emits the ids of their BPE encoding."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.next_node: dict[tuple[int, int], int] = {}
        self.token_at: dict[int, int] = {}
        self.inner: set[int] = set()
        nodes = _ROOT
        for token, rank in ranks.items():
            node = _ROOT
            for byte in token:
                self.inner.add(node)
                if (node, byte) not in self.next_node:
                    nodes += 1
                    self.next_node[node, byte] = nodes
                node = self.next_node[node, byte]
            self.token_at[node] = rank
        self.follows: dict[tuple[int, int], bool] = {}
        self._forget()

    def _forget(self) -> None:
        """Start with the one state in which nothing was read."""
        start = ((-1, _ROOT, ()),)
        self.states = [start]
        self.numbers = {start: 0}
        self.steps: dict[int, tuple[int, tuple[int, ...]]] = {}

    def merge(self, data: bytes) -> list[int]:
        """The encoding by its definition: join the pair of lowest rank, leftmost first."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], len(self.ranks)), i) for i in range(len(parts) - 1))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def may_follow(self, last: int, token: int) -> bool:
        """Whether the two tokens are the encoding of their bytes; last is -1 at the start."""
        if (last, token) not in self.follows:
            before, ids = (b"", [token]) if last < 0 else (self.tokens[last], [last, token])
            self.follows[last, token] = self.merge(before + self.tokens[token]) == ids
        return self.follows[last, token]

    def _step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """The next state and the tokens that are certain by then."""
        guesses = []
        for last, node, pending in self.states[state]:
            node = self.next_node.get((node, byte), -1)
            if node in self.inner:
                guesses.append((last, node, pending))
            token = self.token_at.get(node)
            if token is not None and self.may_follow(last, token):
                guesses.append((token, _ROOT, (*pending, token)))
        sure = 0
        shortest, longest = min(g[2] for g in guesses), max(g[2] for g in guesses)
        while sure < len(shortest) and shortest[sure] == longest[sure]:
            sure += 1
        reached = tuple((last, node, pending[sure:]) for last, node, pending in guesses)
        number = self.numbers.setdefault(reached, len(self.states))
        if number == len(self.states):
            self.states.append(reached)
        return number, shortest[:sure]

    def encode(self, data: bytes) -> list[int]:
        if len(self.steps) > REMEMBERED_STEPS:
            self._forget()
        if len(self.follows) > REMEMBERED_STEPS:
            self.follows.clear()
        out: list[int] = []
        state, steps = 0, self.steps
        for byte in data:
            key = state << 8 | byte
            found = steps.get(key)
            if found is None:
                found = steps[key] = self._step(state, byte)
            state, sure = found
            out += sure
        out += next(pending for _, node, pending in self.states[state] if node == _ROOT)
        return out


class ByteBpe:
    """Encodes and decodes whole texts with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.transducer = Transducer(ranks)
        self.matches = regex.compile(pattern).findall
        self.runs: dict[str, bytes] = {}
        self.tokens = [self.transducer.tokens.get(i, b"") for i in range(max(ranks.values()) + 1)]

    def _encode_run(self, run: str) -> bytes:
        """The ids of a run from those of its matches, which other runs share."""
        matches, known = self.matches(run), self.runs
        for match in matches:
            if match not in known:
                known[match] = np.array(self.transducer.encode(match.encode()), "<u4").tobytes()
        return b"".join(map(known.__getitem__, matches))

    def encode(self, text: str) -> bytes:
        """The ids, little-endian and four bytes each."""
        if len(self.runs) > REMEMBERED_RUNS:
            self.runs.clear()
        runs, known = _RUN.findall(text), self.runs
        for run in set(runs).difference(known):
            known[run] = self._encode_run(run)
        return b"".join(map(known.__getitem__, runs))

    def decode(self, ids: Iterable[bytes]) -> Iterator[str]:
        """Text as chunks of ids arrive; a character cut by a chunk's end waits for the next."""
        characters = codecs.getincrementaldecoder("utf-8")("replace")
        for chunk in ids:
            yield characters.decode(b"".join(map(self.tokens.__getitem__, np.frombuffer(chunk, "<u4").tolist())))
        yield characters.decode(b"", final=True)


def _encoding(path: str, pattern: str) -> ByteBpe:
    """The worker's own encoding of a vocabulary file, loaded once."""
    if (path, pattern) not in _encodings:
        _encodings[path, pattern] = ByteBpe(read_ranks(path), pattern)
    return _encodings[path, pattern]


def encode_texts(
    docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text", pattern: str = PATTERN, decoded: bool = False
) -> DataFrame:
    """The ids of every whole text, and the text decoded from them if asked for.

    ``ranks`` is the path of a vocabulary file that every executor can read.
    Special tokens are ordinary text.  A null or empty text has no ids.
    Columns: the key, ``ids`` (little-endian, four bytes each), ``decoded``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoding(ranks, pattern)
        for batch in batches:
            for low, high in text_slices(batch["text"]):
                ids = [bpe.encode(t) for t in batch["text"].slice(low, high - low).fill_null("").to_pylist()]
                columns = [batch["key"].slice(low, high - low), pa.array(ids, pa.binary())]
                if decoded:
                    chunks = ((x[i : i + (1 << 16)] for i in range(0, len(x), 1 << 16)) for x in ids)
                    columns.append(pa.array(["".join(bpe.decode(c)) for c in chunks], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["key", "ids", "decoded"][: len(columns)])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    schema = f"key {kind}, ids binary" + ", decoded string" * decoded
    return rows.mapInArrow(encode, schema).withColumnRenamed("key", key)


def decode_ids(encoded: DataFrame, ranks: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The key and the ``text`` of every row's ids; null ids give the empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoding(ranks, PATTERN)
        for batch in batches:
            texts = ["".join(bpe.decode([x or b""])) for x in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(texts, pa.string())], ["key", "text"])

    kind = encoded.schema[key].dataType.simpleString()
    rows = encoded.select(encoded[key].alias("key"), encoded[ids].alias("ids"))
    return rows.mapInArrow(decode, f"key {kind}, text string").withColumnRenamed("key", key)
