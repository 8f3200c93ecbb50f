"""The language of texts, from all that is known about them.

What the text itself says is combined by Bayes' rule with the language that
its markup declares, the suffix of its address and what its host usually
writes.  Habits of a host are smoothed with those of its domain, its suffix
and the whole corpus, so that rare hosts lean on their surroundings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, StringType, StructField, StructType

from shelfwise.llm.texts import LOWER, added_up, batch_of, map_texts

#: Hashed byte triples that a language is known by.
TRIPLES = 1 << 15
#: Triples of a text count as so many independent observations at most.
MOST_EVIDENCE = 60.0
#: How often declared languages and national suffixes are taken to be right.
TRUST_DECLARED, TRUST_SUFFIX = 0.9, 0.8
#: Texts that count as much as a host's own.
HOST_PRIOR = 20.0
#: Declared languages that at least so many texts have can be learned.
LEAST_TEXTS = 5
#: The outcome for texts in none of the learned languages, and how likely it is beforehand.
OTHER, OTHER_PRIOR = "other", 0.01
#: Log likelihood of a triple in other languages.  Texts have about -6 in their own language and -10 to -11 in a wrong one.
OTHER_TRIPLE = -9.5
#: A text is accepted if a language is at least so likely ...
LEAST_PROBABILITY = 0.5
#: ... and so much of its words is letters.  Numbers and signs that stand alone are no words.
LEAST_LETTERS = 0.5


def _triples(text: bytes) -> np.ndarray:
    data = np.frombuffer(b" " + b" ".join(text.translate(_LETTERS).split()) + b" ", np.uint8).astype(np.uint32)
    return ((data[:-2] * np.uint32(961) + data[1:-1]) * np.uint32(967) + data[2:]) % np.uint32(TRIPLES) if len(data) > 2 else data[:0]


_NO_WORD = re.compile(rb"(?<!\S)[^\sA-Za-z\x80-\xff]++(?!\S)")
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 32 for b in LOWER)


def learn_texts(items: DataFrame, languages: list[str]) -> np.ndarray:
    """Log frequency of each triple by language, from all texts that declare one.

    ``items`` has ``text`` and ``declared``.  Tasks send one row for each
    language that they meet, whose size doesn't depend on the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, sums = set(languages), {}
        for batch in batches:
            for text, declared in zip(batch.column(0), batch.column(1).to_pylist()):
                if declared in known and text.is_valid:
                    sums.setdefault(declared, np.zeros(TRIPLES))
                    sums[declared] += np.bincount(_triples(text.as_py().encode()), minlength=TRIPLES)
        yield batch_of(["declared", "sums"], pa.array(list(sums), pa.string()), pa.array([s.tobytes() for s in sums.values()], pa.binary()))

    schema = StructType([StructField("declared", StringType()), StructField("sums", BinaryType())])
    rows = added_up(items.select("text", "declared").mapInArrow(count, schema), "declared").collect()
    found = {r["declared"]: np.frombuffer(r["sums"]) for r in rows}
    table = np.array([found.get(language, np.zeros(TRIPLES)) for language in languages]).reshape(-1, TRIPLES) + 0.5
    return np.log(table / table.sum(1, keepdims=True)).astype(np.float32)


def host_habits(items: DataFrame, languages: list[str]) -> DataFrame:
    """``host`` and ``habit``, the log probability of each language there.

    Counts are grouped by host; those of its domain, its suffix and the corpus
    are sums of them.  Each level is smoothed with the one above.
    """
    if not languages:
        return items.select("host", F.array().cast("array<double>").alias("habit")).limit(0)
    counts = items.where(F.col("host").isNotNull()).groupBy("host", "domain", "suffix").agg(
        *[F.sum(F.when(F.col("declared") == language, 1.0).otherwise(0.0)).alias(f"c{n}") for n, language in enumerate(languages)]
    )
    columns = [f"c{n}" for n in range(len(languages))]
    everywhere = counts.agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in columns]).first()
    above = [(c + 1) / (sum(everywhere) + len(languages)) for c in everywhere]
    rows = counts.withColumn("habit", F.array(*map(F.lit, above)))
    for level in ("suffix", "domain", "host"):
        sums = counts.groupBy(F.coalesce(level, F.lit("")).alias("level")).agg(F.array(*[F.sum(c) for c in columns]).alias("sums"))
        total = F.aggregate("sums", F.lit(0.0), lambda a, b: a + b)
        rows = rows.withColumn("level", F.coalesce(level, F.lit(""))).join(sums, "level").withColumn(
            "habit", F.zip_with("sums", "habit", lambda c, p: (c + HOST_PRIOR * p) / (total + HOST_PRIOR))
        ).drop("level", "sums")
    return rows.groupBy("host").agg(F.transform(F.max("habit"), F.ln).alias("habit"))


def text_evidence(spark: SparkSession, items: DataFrame, model: np.ndarray, id_column: str) -> DataFrame:
    """``evidence`` of each text for each language and at last for any other, and the share of ``letters`` in its words."""
    shared = spark.sparkContext.broadcast(model)

    def start():
        def work(ids, texts):
            pairs = [_weigh(text, shared.value) for text in texts]
            yield batch_of([id_column, "evidence", "letters"], ids, pa.array([p[0] for p in pairs], pa.list_(pa.float64())), [p[1] for p in pairs])

        return work

    return map_texts(items, start, [StructField("evidence", ArrayType(DoubleType())), StructField("letters", DoubleType())], id_column)


def _weigh(text: bytes, model: np.ndarray) -> tuple[list[float], float]:
    triples = _triples(text)
    letters = len(b"".join(text.translate(_LETTERS).split())) / max(1, len(b"".join(_NO_WORD.sub(b"", text).split())))
    if not len(triples):
        return [0.0] * (len(model) + 1), letters
    mean = np.array([*(row[triples].mean() for row in model), OTHER_TRIPLE], float)
    return (mean * min(len(triples), MOST_EVIDENCE)).tolist(), letters


def posterior(languages: list[str], suffixes: dict[str, str]) -> Column:
    """Probability of each language, and at last of any other, from ``evidence``,
    ``declared``, ``suffix`` and ``habit``.  What is missing says nothing."""
    less = lambda trust: float(np.log((1 - trust) / max(1, len(languages))))

    def says(column: Column, value: str, trust: float) -> Column:
        return F.when(column == value, float(np.log(trust))).when(column.isNotNull(), less(trust)).otherwise(0.0)

    declared = F.when(F.col("declared").isin(languages), F.col("declared")).when(F.col("declared") != "", OTHER)
    suffix = F.when(F.col("suffix").isin(list(suffixes)), F.col("suffix"))
    national = {language: suffix for suffix, language in suffixes.items()}
    sums = F.array(*[
        F.col("evidence")[n]
        + says(declared, language, TRUST_DECLARED)
        + says(suffix, national.get(language, "-"), TRUST_SUFFIX)
        + (F.lit(float(np.log(OTHER_PRIOR))) if language == OTHER else F.coalesce(F.col("habit")[n], F.lit(0.0)))
        for n, language in enumerate([*languages, OTHER])
    ])
    powers = F.transform(sums, lambda x: F.exp(x - F.array_max(sums)))
    return F.transform(powers, lambda x: x / F.aggregate(powers, F.lit(0.0), lambda a, b: a + b))


def identify(
    spark: SparkSession,
    items: DataFrame,
    languages: tuple[str, ...] | None = None,
    suffixes: dict[str, str] | None = None,
    id_column: str = "doc_id",
) -> DataFrame:
    """``language``, its ``probability`` and ``accepted`` for every item.

    ``items`` has the id, ``text``, ``declared`` (a language code), ``host``,
    ``domain`` and ``suffix``; all but the id may be null.  An item without
    letters has no language: it is null, with probability 0, and not accepted.
    Repeated rows get a row each.  ``suffixes`` are national ones with their
    language.  Unless ``languages`` are given, they are those that enough items
    declare; a text in none of them is ``other`` and not accepted.
    """
    if languages is None:
        often = items.where("declared != ''").groupBy("declared").count().where(F.col("count") >= LEAST_TEXTS)
        languages = tuple(row["declared"] for row in often.collect())
    names = sorted(set(languages) - {OTHER})
    suffixes = {language: language for language in names} if suffixes is None else suffixes
    about = items.select(F.struct(F.col(id_column).alias("id"), "declared", "host", "suffix").alias("about"), "text")
    evidence = text_evidence(spark, about, learn_texts(items, names), "about")
    best, language = F.array_max("chances"), F.array(*map(F.lit, [*names, OTHER]))[F.array_position("chances", F.array_max("chances")).cast("int") - 1]
    return (
        evidence.select("about.*", "evidence", "letters")
        .join(host_habits(items, names), "host", "left")
        .withColumn("chances", posterior(names, suffixes))
        .select(
            F.col("id").alias(id_column),
            F.when(F.col("letters") > 0, language).alias("language"),
            F.when(F.col("letters") > 0, best).otherwise(0.0).alias("probability"),
            ((language != OTHER) & (best >= LEAST_PROBABILITY) & (F.col("letters") >= LEAST_LETTERS)).alias("accepted"),
        )
    )


def web_address(url: str) -> tuple[Column, Column, Column]:
    """Host, domain and suffix of an address column."""
    host = F.lower(F.nullif(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1), F.lit("")))
    parts = F.split(host, r"\.")
    return host, F.array_join(F.slice(parts, F.greatest(F.size(parts) - 1, F.lit(1)), 2), "."), F.element_at(parts, -1)


def page_text(html: str) -> Column:
    """A page's text without scripts, styles, comments and tags."""
    bare = F.regexp_replace(html, r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->", " ")
    return F.regexp_replace(bare, r"<[^>]*>", " ")
