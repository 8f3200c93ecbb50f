"""Document fingerprints that show what changed between two versions.

A text's passages are hashed, and each hash is added to a few cells of a small
table.  The table of one version minus that of another holds only the passages
that differ; taking out those that are alone in a cell, one after the other,
recovers them.  If too many differ for the size of the tables, larger ones are
tried.  The smallest table is the text's fingerprint.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from shelfwise.llm.texts import SLICE_BYTES, as_bytes, mix

#: A passage is a line, or a stretch of so many bytes of a long one.
PASSAGE = re.compile(rb"[^\n]{1,32}\n?|\n")
#: Each passage is in one cell of each of three parts.
PARTS = 3
#: Cells of a part of the smallest table, as a power of two, and the growth at each retry.
SMALLEST, GROWTH = 2, 2

_SALTS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
_ONE, _MINUS = np.uint64(1), np.uint64(2**64 - 1)


class Passages:
    """The distinct keys of the passages of several texts, by text.  Equal
    passages of a text have keys of their own, by how often they came before."""

    def __init__(self, texts: list[bytes]):
        found = [PASSAGE.findall(text) for text in texts]
        self.sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.owner = np.repeat(np.arange(len(found)), self.sizes)
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(p) for own in found for p in own), np.uint64, len(self.owner))
        order = np.lexsort((hashes, self.owner))
        hashes = hashes[order]  # still sorted by owner
        first = np.ones(len(order), bool)
        first[1:] = (hashes[1:] != hashes[:-1]) | (self.owner[1:] != self.owner[:-1])
        place = np.arange(len(order))
        before = place - np.maximum.accumulate(np.where(first, place, 0))
        self.keys = mix(hashes + before.astype(np.uint64) * _SALTS[0])

    def tables(self, texts: np.ndarray, power: int) -> np.ndarray:
        """For each of the given texts, one table with the count of passages,
        the sum of keys and the sum of checks in each cell."""
        places = np.zeros(len(self.sizes), np.int64)
        distinct, row = np.unique(texts, return_inverse=True)
        places[distinct] = np.arange(1, len(distinct) + 1)
        own = places[self.owner]
        keys, own = self.keys[own > 0], own[own > 0] - 1
        tables = np.zeros((3, len(distinct), PARTS << power), np.uint64)
        for part in range(PARTS):
            cell = own * (PARTS << power) + _cells(keys, part, power)
            for sums, values in zip(tables, (_ONE, keys, mix(keys))):
                np.add.at(sums.reshape(-1), cell, values)
        return tables[:, row]


def _cells(keys: np.ndarray, part: int, power: int) -> np.ndarray:
    return (part << power) + (mix(keys ^ _SALTS[part]) >> np.uint64(64 - power)).astype(np.int64)


def _peel(difference: np.ndarray, power: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pair, key and sign of all differing passages that can be recovered,
    and whether nothing else is left of each pair."""
    counts, sums, checks = difference
    found, idle, part = [], 0, 0
    while idle < PARTS:
        cells = slice(part << power, (part + 1) << power)
        added = counts[:, cells] == _ONE
        keys = np.where(added, sums[:, cells], -sums[:, cells])
        alone = (added | (counts[:, cells] == _MINUS)) & (np.where(added, checks[:, cells], -checks[:, cells]) == mix(keys))
        pair, place = np.nonzero(alone)  # a key has one cell in each part, so it is found once
        if len(pair):
            keys, sign = keys[pair, place], np.where(added[pair, place], _ONE, _MINUS)
            for other in range(PARTS):
                at = (pair, _cells(keys, other, power))
                np.subtract.at(counts, at, sign)
                np.subtract.at(sums, at, sign * keys)
                np.subtract.at(checks, at, sign * mix(keys))
            found.append((pair, keys, sign == _ONE))
        idle, part = 0 if len(pair) else idle + 1, (part + 1) % PARTS
    done = ~difference.any(axis=(0, 2))
    pairs, keys, added = map(np.concatenate, zip(*found)) if found else (np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, bool))
    return pairs, keys, added, done


def differences(passages: Passages, new: np.ndarray, old: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each pair of a new and an old text: pair, key and whether it was
    added, of every passage that only one of them has."""
    found, open_pairs, power = [], np.arange(len(new)), SMALLEST
    while len(open_pairs):
        # Pairs whose tables together would be too large are worked on in turn.
        step, later = max(1, SLICE_BYTES // (PARTS << power) // 8), []
        for start in range(0, len(open_pairs), step):
            some = open_pairs[start : start + step]
            pair, keys, added, done = _peel(passages.tables(new[some], power) - passages.tables(old[some], power), power)
            whole = done[pair]
            found.append((some[pair[whole]], keys[whole], added[whole]))
            later.append(some[~done])
        open_pairs, power = np.concatenate(later), power + GROWTH
    return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, bool))


def likeness(sizes: np.ndarray, new: np.ndarray, old: np.ndarray, changes: np.ndarray) -> np.ndarray:
    """Shared passages as a part of all, for pairs with so many differing
    ones.  Two empty texts are alike."""
    every = (sizes[new] + sizes[old] + changes) / 2
    return np.where(every > 0, 1 - changes / np.maximum(every, 1), 1.0)


def _fingerprints(passages: Passages, n: int) -> list[str]:
    tables = passages.tables(np.arange(n), SMALLEST).transpose(1, 0, 2)
    return [base64.b64encode(table.astype("<u8").tobytes()).decode() for table in tables]


def compare_versions(rows: DataFrame, versions: list[str], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of each text and of other versions of it, and what differs.

    ``versions`` names the columns with the other versions.  Returns the id,
    ``n_chars`` and ``fingerprint`` of the text, and for each version a column
    of its name with ``fingerprint``, ``likeness`` (shared passages as a part
    of all, 1 for two empty texts) and the keys of the passages that it has
    ``added`` and ``removed``.  A null text counts as empty; repeated and
    missing ids each have their row.  The order of passages doesn't count.
    """
    keys = ArrayType(LongType())
    version = StructType([StructField("fingerprint", StringType()), StructField("likeness", DoubleType()), StructField("added", keys), StructField("removed", keys)])
    own = [StructField(id_column, rows.schema[id_column].dataType), StructField("n_chars", LongType()), StructField("fingerprint", StringType())]
    schema = StructType(own + [StructField(name, version) for name in versions])

    def run(batches):
        for batch in batches:
            for some in _slices(batch):
                n, texts = some.num_rows, [as_bytes(column) for column in some.columns[1:]]
                passages, here = Passages([text for column in texts for text in column]), np.arange(n)
                prints = pa.array(_fingerprints(passages, n * len(texts)))
                columns = [some.column(0), pa.array([len(text.decode()) for text in texts[0]]), prints[:n]]
                for k in range(1, len(texts)):
                    pair, changed, added = differences(passages, here + k * n, here)
                    alike = likeness(passages.sizes, here + k * n, here, np.bincount(pair, minlength=n))
                    lists = [_lists(pair[which], changed[which], n) for which in (added, ~added)]
                    columns.append(pa.StructArray.from_arrays([prints[k * n : (k + 1) * n], pa.array(alike), *lists], version.fieldNames()))
                yield pa.RecordBatch.from_arrays(columns, schema.fieldNames())

    return rows.select(id_column, *[F.col(c).cast("string") for c in (text_column, *versions)]).mapInArrow(run, schema)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with texts of bounded size; a longer row is alone."""
    size = sum(np.asarray(pc.fill_null(pc.binary_length(column), 0), np.int64) for column in batch.columns[1:])
    part = np.cumsum(size) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    return (batch.slice(start, end - start) for start, end in zip(cuts, cuts[1:]) if end > start)


def _lists(pair: np.ndarray, keys: np.ndarray, n: int) -> pa.Array:
    ends = np.append(0, np.cumsum(np.bincount(pair, minlength=n)))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[np.argsort(pair, kind="stable")].view(np.int64)))
