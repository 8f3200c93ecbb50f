"""Byte-pair encoding and decoding of whole texts.

Texts are cut into words by the vocabulary's own rule.  Distinct words go
into a trie, which is walked depth first: the ids of a prefix are the ids of
a shorter prefix plus one last token, so prefixes that words share are
encoded once.  The result equals that of repeated lowest-rank merging.
"""

from __future__ import annotations

import gc
import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField
from tokenizers import Tokenizer

from shelfwise.llm.texts import batch_of, map_texts

#: White space as the vocabulary's cutting rule knows it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BEFORE_SPACE = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")
_RUN_OF_SPACE = re.compile(f"[{SPACE}][{SPACE}]|^[{SPACE}]|[{SPACE}]$")
#: The cutting rule of byte-level vocabularies.
CUTTING_RULE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Below this character every Unicode version has the same letters and numbers.
SETTLED = "\u0370"
#: Pieces, and pairs of tokens, that a task remembers before it starts afresh.
MOST_PIECES = 700_000
MOST_PAIRS = 1_000_000
#: Words with more bytes are encoded by themselves.
LONG_WORD = 1_000


class Vocabulary:
    """A byte-level vocabulary file and the encoding of its words."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.cutter = Tokenizer.from_file(path).pre_tokenizer
        self.rule = regex.compile(CUTTING_RULE)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids: dict[str, int] = spec["model"]["vocab"]
        size = max([*ids.values(), *self.special.values()]) + 1
        self.made = [-1] * size  # rank of the merge that makes a token; -1 for single bytes
        self.halves: list[tuple[int, int]] = [(0, 0)] * size
        self.rank: dict[tuple[int, int], int] = {}
        whole = [True] * size  # whether the token's own text is encoded as the token
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            token, pair = ids[left + right], (ids[left], ids[right])
            self.rank[pair], self.made[token], self.halves[token] = rank, rank, pair
            whole[token] = whole[pair[0]] and whole[pair[1]] and self.apart(*pair, before=rank)
        byte_of = _byte_alphabet()
        self.bytes_of = [b""] * size
        for text, i in ids.items():
            if text not in self.special:
                self.bytes_of[i] = bytes(byte_of[c] for c in text)
        self.usable = {text: i for i, text in enumerate(self.bytes_of) if text and whole[i]}
        self.states: dict[bytes, int] = {b"": 0}
        self.texts, self.endings = [b""], [()]
        self.next_state: dict[int, int] = {}
        for text, i in self.special.items():
            self.bytes_of[i] = text.encode()
        self.pairs: dict[int, bool] = {}
        self.words: dict[bytes, bytes] = {}

    def apart(self, left: int, right: int, before: float = float("inf")) -> bool:
        """Whether merging the joined text, up to a rank, leaves the border
        between two tokens alone.

        Merges are undone from the latest back; each step asks whether the
        parts that then met at the border would have been merged sooner.
        """
        made, halves, rank = self.made, self.halves, self.rank
        while True:
            joined = rank.get((left, right))
            if joined is not None and joined < before:
                return False
            if made[left] > made[right]:
                before, left = made[left], halves[left][1]
            elif made[right] >= 0:  # at equal ranks the pair further left goes first
                before, right = made[right] + 1, halves[right][0]
            else:
                return True

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """Ids of each distinct word as little-endian 32-bit integers."""
        if len(self.pairs) > MOST_PAIRS:
            self.pairs.clear()
        found, short = {}, []
        for word in words:
            if len(word) > LONG_WORD:  # alone, since a trie of its bytes would be large
                found[word] = self.encode_long(word)
            else:
                short.append(word)
        last_token, next_state = self.last_token, self.next_state.get
        # By length, of the prefixes on the way to the current node: the last token and where it begins.
        last, begins = [0], [0]
        todo = [(_trie(short), 0, 0)]
        while todo:
            node, state, n = todo.pop()
            if n:
                del last[n:], begins[n:]
                token, start = last_token(state, n, last)
                last.append(token)
                begins.append(start)
            for byte, child in node.items():
                if byte == _END:
                    found[child] = _ids(last, begins)
                else:
                    below = next_state(state << 8 | byte)
                    todo.append((child, self.read(state, byte) if below is None else below, n + 1))
        return found

    @cached_property
    def beginnings(self) -> set[bytes]:
        return {text[:n] for text in self.usable for n in range(len(text) + 1)}

    def read(self, state: int, byte: int) -> int:
        """The state after one more byte.  A state stands for the longest end
        of what was read that a token begins with; ``endings`` has the length
        and id of every token that it ends in, the longest first."""
        text = self.texts[state] + bytes([byte])
        while text not in self.beginnings:
            text = text[1:]
        new = self.states.setdefault(text, len(self.texts))
        if new == len(self.texts):
            self.texts.append(text)
            self.endings.append(tuple((len(text) - n, self.usable[text[n:]]) for n in range(len(text)) if text[n:] in self.usable))
        self.next_state[state << 8 | byte] = new
        return new

    def last_token(self, state: int, n: int, last: Sequence[int]) -> tuple[int, int]:
        """The last token of the first ``n`` bytes and where it begins, given
        the last tokens of all shorter beginnings."""
        for length, token in self.endings[state]:
            if length == n:
                return token, 0
            pair = last[n - length] << 20 | token
            fits = self.pairs.get(pair)
            if fits is None:
                fits = self.pairs[pair] = self.apart(last[n - length], token)
            if fits:
                return token, n - length
        raise ValueError("the vocabulary lacks a byte")

    def encode_long(self, word: bytes) -> bytes:
        last, begins, state = array("I", [0]), array("I", [0]), 0
        for n, byte in enumerate(word, 1):
            below = self.next_state.get(state << 8 | byte)
            state = self.read(state, byte) if below is None else below
            token, start = self.last_token(state, n, last)
            last.append(token)
            begins.append(start)
        return _ids(last, begins)

    def cut(self, piece: str) -> list[bytes]:
        """The words of a piece of text."""
        if max(piece) < SETTLED:
            return [word.encode() for word in self.rule.findall(piece)]
        return [piece[a:b].encode() for _, (a, b) in self.cutter.pre_tokenize_str(piece)]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces of text that begin and end where words do."""
        cut = [self.cut(piece) for piece in pieces]
        if len(self.words) > MOST_PIECES:
            self.words.clear()
        with _not_collecting():
            self.words.update(self.encode_words({word for words in cut for word in words} - self.words.keys()))
        return [b"".join([self.words[word] for word in words]) for words in cut]

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def _ids(last: Sequence[int], begins: Sequence[int]) -> bytes:
    """The tokens of a word, from the last one back."""
    ids, at = array("I"), len(last) - 1
    while at:
        ids.append(last[at])
        at = begins[at]
    ids.reverse()
    return ids.tobytes()


_END = -1


def _trie(words: Iterable[bytes]) -> dict:
    """Nested dictionaries by byte; the key -1 has the word that ends there."""
    trie: dict = {}
    for word in words:
        node = trie
        for byte in word:
            below = node.get(byte)
            if below is None:
                below = node[byte] = {}
            node = below
        node[_END] = word
    return trie


@contextmanager
def _not_collecting() -> Iterator[None]:
    """While many new objects stay in use, each search for garbage goes over
    all of them and finds nothing."""
    collecting = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if collecting:
            gc.enable()


def _byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file: itself
    where it can be seen, else the next free one from U+0100."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + n): b for n, b in enumerate(hidden)}


class TextEncoder:
    """Encodes whole texts piece by piece and remembers the pieces.

    A piece ends before a space or line end that follows other text, where
    the cutting rule always ends a word too.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], list[bytes]], special: dict[str, int]):
        self.encode_pieces = encode_pieces
        self.special = {text: i.to_bytes(4, "little") for text, i in special.items()}
        self.cut_special = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")
        self.known: dict[str, bytes] = {}
        self.spaced: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        if len(self.known) + len(self.spaced) > MOST_PIECES:
            self.known.clear()
            self.spaced.clear()
        plans = [self._plan(text) for text in texts]
        whole = {"\n"}.union(*(p for plan in plans for p, _ in plan)) - self.known.keys()
        after = set().union(*(s for plan in plans for _, s in plan)) - self.spaced.keys()
        both = [*whole, *(" " + piece for piece in after)]
        ids = self.encode_pieces(both)
        self.known.update(zip(whole, ids))
        self.spaced.update(zip(after, ids[len(whole) :]))
        known, spaced = self.known.__getitem__, self.spaced.__getitem__
        return [b"".join([b"".join(map(known, p)) + b"".join(map(spaced, s)) for p, s in plan]) for plan in plans]

    def _plan(self, text: str) -> list[tuple[list[str], list[str]]]:
        """Runs of pieces: some as they stand, then some that follow a space."""
        plan: list[tuple[list[str], list[str]]] = []
        if any(s in text for s in self.special):
            for part in self.cut_special.split(text):
                if part in self.special:
                    self.known[part] = self.special[part]
                    plan.append(([part], []))
                elif part:
                    plan += self._plan(part)
            return plan
        if not text:
            return plan
        if _RUN_OF_SPACE.search(text):  # such a run has to stay together
            return [(_BEFORE_SPACE.split(text), [])]
        for n, line in enumerate(text.split("\n")):
            first, *rest = line.split(" ")
            plan.append((["\n", first] if n else [first], rest))
        return plan


def encode_texts(docs: DataFrame, vocabulary_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every whole text, and the text that they decode to.

    One row per row of ``docs``: the id, ``ids`` (binary, little-endian
    32-bit integers) and ``decoded``.  Null and empty texts have no ids and
    decode to an empty text; repeated rows are encoded like any other.
    Special tokens of the vocabulary are found in the text.  The vocabulary
    file must exist on every executor.
    """

    def start():
        vocabulary = Vocabulary(vocabulary_path)
        encoder = TextEncoder(vocabulary.encode_pieces, vocabulary.special)

        def work(row_ids, texts):
            ids = encoder.encode([text.decode() for text in texts])
            yield batch_of([id_column, "ids", "decoded"], row_ids, pa.array(ids, pa.binary()), [vocabulary.decode(i) for i in ids])

        return work

    return map_texts(docs, start, [StructField("ids", BinaryType()), StructField("decoded", StringType())], id_column, text_column)
