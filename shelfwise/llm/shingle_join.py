"""Near copies among documents, by the Jaccard similarity of their shingles.

All shingles have one global order, which is cut into fragments.  A fragment
finds, apart from all others, which shingles several texts share.  A text's
rarest shared shingles lead to the texts that can be similar enough; within
these groups the overlaps of each pair are counted fragment by fragment and
summed, which decides exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from shelfwise.llm.components import connected_components
from shelfwise.llm.texts import WordHashes, batch_of, map_texts, mix, windows
from shelfwise.session import scratch_path

#: Words in a shingle.
WIDTH = 5
#: Links need 100 * overlap >= PERCENT * union.
PERCENT = 75
#: Characters of text whose shingles make one fragment.
FRAGMENT_CHARS = 20_000_000
#: A shingle in so large a share of a slice's texts is common.  There are at
#: most 1 / COMMON times as many such shingles as a text has on average.
COMMON = 0.005
LEAST_COMMON = 8
#: Texts whose overlaps are counted together, and shingles counted at once.
BLOCK = 2_048
COLUMNS = 2_048


def shingle_sets(hashes: WordHashes, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of texts: each one's hash, ordered by text, and
    for each text the size of its set, a digest of it, and whether an earlier
    text has the same set."""
    words, ends = hashes.of(texts)
    keys, first = windows(words, ends, WIDTH)
    text = np.searchsorted(ends, first, side="right") - 1
    length = np.diff(ends)
    short = np.flatnonzero((length > 0) & (length < WIDTH))
    whole = [mix(np.array([hash_run(words[ends[n] : ends[n + 1]])], np.uint64))[0] for n in short]
    keys, text = np.concatenate([keys, np.array(whole, np.uint64)]), np.concatenate([text, short])
    order = np.lexsort((keys, text))
    keys, text = keys[order], text[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    keys, text = keys[new], text[new]
    size = np.bincount(text, minlength=len(texts))
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(keys ^ np.uint64(0xA5A5)), dtype=np.uint64)])
    stop = np.cumsum(size)
    digest = mix(total[stop] - total[stop - size] + size.astype(np.uint64)).view(np.int64)
    _, original = np.unique(digest, return_index=True)
    repeated = np.ones(len(texts), bool)
    repeated[original] = False
    return keys, size, digest, repeated | (size == 0)


def hash_run(words: np.ndarray) -> int:
    value = len(words)
    for word in words.tolist():
        value = (value * 0x9E3779B97F4A7C15 + word) % 2**64
    return value


def near_copy_groups(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``n_shingles`` and ``component_id`` of every row of ``docs``.

    Documents are linked if their sets are similar enough; the component is
    the smallest id that links lead to.  A text with fewer than five words
    has one shingle; one without words, or null, has none and is linked with
    nothing.  Repeated rows, like other copies, are in one component.
    """
    about, common = _first_pass(spark, docs, id_column, text_column)
    chars = docs.agg(F.sum(F.length(text_column))).first()[0] or 0
    shared = _shared_shingles(spark, docs, common, -(-chars // FRAGMENT_CHARS) or 1, id_column, text_column)
    links = _links(spark, shared)
    groups = connected_components(spark, links)

    named = about.join(groups, about["digest"] == groups["node"], "left").select(
        id_column, "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "digest")).alias("group")
    )
    smallest = named.where("group is not null").groupBy("group").agg(F.min(id_column).alias("component_id"))
    return named.join(smallest, "group", "left").select(id_column, "n_shingles", F.coalesce("component_id", id_column).alias("component_id"))


def _first_pass(spark: SparkSession, docs: DataFrame, id_column: str, text_column: str) -> tuple[DataFrame, tuple[np.ndarray, np.ndarray]]:
    """Size and digest of every set, and how often common shingles were seen."""

    def start():
        hashes = WordHashes()

        def work(ids, texts):
            keys, size, digest, repeated = shingle_sets(hashes, texts)
            yield batch_of([id_column, *names], ids, size, digest, pa.nulls(len(ids), pa.int64()))
            often, seen = np.unique(keys[np.repeat(~repeated, size)], return_counts=True)
            much = seen >= max(LEAST_COMMON, COMMON * (~repeated).sum())
            none = pa.nulls(int(much.sum()), ids.type)
            yield batch_of([id_column, *names], none, pa.nulls(len(none), pa.int64()), often[much].view(np.int64), seen[much])

        return work

    names = ["n_shingles", "digest", "seen"]
    path = scratch_path(spark, "shingle-sets")
    map_texts(docs, start, [StructField(name, LongType()) for name in names], id_column, text_column).write.parquet(path)
    both = spark.read.parquet(path)
    about = both.where("seen is null").drop("seen")
    n_texts = about.count()
    seen = both.where("seen is not null").groupBy("digest").agg(F.sum("seen").alias("n")).where(F.col("n") >= max(LEAST_COMMON, COMMON * n_texts))
    common = seen.toArrow()
    return about, (common.column("digest").to_numpy().view(np.uint64), common.column("n").to_numpy())


def _shared_shingles(spark: SparkSession, docs: DataFrame, common: tuple[np.ndarray, np.ndarray], n_fragments: int, id_column: str, text_column: str) -> DataFrame:
    """``shingle`` and its frequency ``n`` for each set (``digest``, ``size``)
    that has a shingle which others have too."""
    order = np.argsort(common[0])
    shared = spark.sparkContext.broadcast((common[0][order], common[1][order]))

    def start():
        hashes = WordHashes()
        often, seen = shared.value

        def work(ids, texts):
            keys, size, digest, repeated = shingle_sets(hashes, texts)
            text = np.repeat(np.arange(len(texts)), size)
            keep = ~repeated[text]
            keys, text = keys[keep], text[keep]
            if len(often):
                at = np.minimum(np.searchsorted(often, keys), len(often) - 1)
                is_common = often[at] == keys
                # Known to be shared; these go on under a number of their own.
                yield _rows(-1 - int(digest[0] & 0xFFFF), digest, size, text[is_common], keys[is_common], seen[at[is_common]])
                keys, text = keys[~is_common], text[~is_common]
            fragment = ((keys >> np.uint64(32)) * np.uint64(n_fragments) >> np.uint64(32)).astype(np.int64)
            ordered = np.argsort(fragment, kind="stable")
            cuts = np.searchsorted(fragment[ordered], np.arange(n_fragments + 1))
            for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if a < b:
                    yield _rows(n, digest, size, text[ordered[a:b]], keys[ordered[a:b]], None)

        return work

    fields = [StructField("fragment", IntegerType()), *[StructField(name, BinaryType()) for name in ("digests", "sizes", "counts", "shingles", "seen")]]
    pieces = map_texts(docs, start, fields, id_column, text_column, keep_id=False)

    def meet(rows: pa.Table) -> pa.Table:
        """The shingles of one fragment that more than one set has."""

        def read(name: str, kind: type) -> np.ndarray:
            return np.concatenate([np.frombuffer(b, kind) for b in rows.column(name).to_pylist()])

        counts = read("counts", np.uint32)
        digest, size = np.repeat(read("digests", np.int64), counts), np.repeat(read("sizes", np.uint32), counts)
        shingle, n = read("shingles", np.int64), read("seen", np.int64)
        if not len(n):
            order = np.lexsort((digest, shingle))
            digest, size, shingle = digest[order], size[order], shingle[order]
            new = np.ones(len(shingle), bool)
            new[1:] = (shingle[1:] != shingle[:-1]) | (digest[1:] != digest[:-1])
            digest, size, shingle = digest[new], size[new], shingle[new]
            first = np.flatnonzero(np.concatenate([[True], shingle[1:] != shingle[:-1]]))
            times = np.diff(np.append(first, len(shingle)))
            n = np.repeat(times, times)
            digest, size, shingle, n = (x[n > 1] for x in (digest, size, shingle, n))
        return pa.table({"digest": digest, "size": size.astype(np.int64), "shingle": shingle, "n": n})

    schema = StructType([StructField(name, LongType()) for name in ("digest", "size", "shingle", "n")])
    path = scratch_path(spark, "shared-shingles")
    pieces.groupBy("fragment").applyInArrow(meet, schema).write.parquet(path)
    return spark.read.parquet(path)


def _rows(fragment: int, digest: np.ndarray, size: np.ndarray, text: np.ndarray, keys: np.ndarray, seen: np.ndarray | None) -> pa.RecordBatch:
    there, counts = np.unique(text, return_counts=True)
    parts = [digest[there], size[there].astype(np.uint32), counts.astype(np.uint32), keys, np.empty(0) if seen is None else seen]
    return batch_of(
        ["fragment", "digests", "sizes", "counts", "shingles", "seen"], pa.array([fragment], pa.int32()), *[pa.array([p.tobytes()], pa.binary()) for p in parts]
    )


def _links(spark: SparkSession, shared: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of digests that join all sets which links join."""
    # Sets similar enough share one of their rarest shingles: of so many that
    # the rest alone would be too few.  Unshared shingles are the rarest.
    by_set = Window.partitionBy("digest")
    rest = F.ceil(F.col("size") * PERCENT / 100)
    rarest = (
        shared.repartition("digest")
        .dropDuplicates(["digest", "shingle"])
        .withColumn("place", F.row_number().over(by_set.orderBy("n", "shingle")))
        .withColumn("n_shared", F.count("shingle").over(by_set))
        .where(F.col("place") <= F.col("n_shared") - rest + 1)
    )
    path = scratch_path(spark, "rarest-shingles")
    rarest.select("digest", "shingle").write.parquet(path)
    rarest = spark.read.parquet(path)
    leaders = rarest.groupBy("shingle").agg(F.min("digest").alias("leader"), F.max("digest").alias("other")).where("leader != other")
    near = connected_components(spark, rarest.join(leaders, "shingle").select(F.col("digest").alias("a"), F.col("leader").alias("b")))

    # Large groups are cut into blocks by size, and all pairs of blocks whose
    # sizes can match are compared.
    sized = shared.groupBy("digest").agg(F.first("size").alias("size")).join(near, F.col("digest") == F.col("node")).select("digest", "size", "component")
    n_blocks = sized.groupBy("component").agg(F.ceil(F.count("digest") / BLOCK).alias("blocks"))
    large = n_blocks.where("blocks > 1")
    small = sized.join(large, "component", "left_anti").select("digest", "component", F.lit(0).alias("i"), F.lit(0).alias("j"))
    place = F.percent_rank().over(Window.partitionBy("component").orderBy("size", "digest"))
    cut = sized.join(large, "component").withColumn("block", F.least(F.floor(place * F.col("blocks")), F.col("blocks") - 1).cast("int"))
    reach = cut.groupBy("component", "block").agg(F.min("size").alias("low"), F.max("size").alias("high"))
    i, j = reach.alias("i"), reach.alias("j")
    pairs = i.join(j, (F.col("i.component") == F.col("j.component")) & (F.col("i.block") < F.col("j.block")) & (F.col("i.high") * 100 >= F.col("j.low") * PERCENT))
    pairs = pairs.select(F.col("i.component").alias("component"), F.col("i.block").alias("i"), F.col("j.block").alias("j"))
    sides = pairs.withColumn("block", F.explode(F.array("i", "j"))).unionByName(reach.select("component", "block", F.col("block").alias("i"), F.col("block").alias("j")))
    tasks = small.unionByName(cut.join(sides, ["component", "block"]).select("digest", "component", "i", "j"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Takes groups one after the other, as they come sorted."""
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            group = np.stack([batch.column(n).to_numpy() for n in range(3)])
            starts = np.append(0, np.flatnonzero((group[:, 1:] != group[:, :-1]).any(0)) + 1)
            if held and any(held[-1].column(n)[-1] != batch.column(n)[0] for n in range(3)):
                yield _compare(held)
                held = []
            for a, b in zip(starts, np.append(starts[1:], batch.num_rows)):
                held.append(batch.slice(a, b - a))
                if b < batch.num_rows:
                    yield _compare(held)
                    held = []
        if held:
            yield _compare(held)

    keys = ["component", "i", "j"]
    rows = shared.select("digest", "size", "shingle").join(tasks, "digest").select(*keys, "digest", "size", "shingle")
    schema = StructType([StructField("a", LongType()), StructField("b", LongType())])
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, schema)


def _compare(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    digest, size, shingle = (np.concatenate([p.column(n).to_numpy() for p in parts]) for n in (3, 4, 5))
    sets, first, row = np.unique(digest, return_index=True, return_inverse=True)
    size = size[first]
    _, column, times = np.unique(shingle, return_inverse=True, return_counts=True)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, len(times), COLUMNS):  # partial overlaps, one fragment of the order after the other
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        has = np.zeros((len(sets), min(COLUMNS, len(times) - start)), np.float32)
        has[row[a:b], column[a:b] - start] = 1
        overlap += has @ has.T
    overlap = overlap.astype(np.int64)  # products of large sets need whole numbers
    linked = 100 * overlap >= PERCENT * (size[:, None] + size[None, :] - overlap)
    # Each set is tied to the first one that its links lead to.
    group = np.full(len(sets), -1)
    for n in range(len(sets)):
        if group[n] < 0:
            group[n], todo = n, [n]
            while todo:
                new = np.flatnonzero(linked[todo.pop()] & (group < 0))
                group[new] = n
                todo += new.tolist()
    tied = np.flatnonzero(group != np.arange(len(sets)))
    return batch_of(["a", "b"], sets[tied], sets[group[tied]])
