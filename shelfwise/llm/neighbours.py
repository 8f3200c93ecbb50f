"""Each document beside the one after it, without sorting all in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfwise.llm.texts import SLICE_BYTES, batch_of


def with_next(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id and text of every document, and as ``next_text`` that of the next by
    falling id; behind the last comes the first.

    Ids are whole numbers.  Documents without one are last, equal ids go by
    text, and a null text counts as empty.  Documents are dealt out in runs
    that follow on each other, with the first of a run also sent to the run
    before it.  So each text is shuffled once, and as a task reads its runs in
    order, they may be larger than its memory.
    """
    spark = docs.sparkSession
    place = F.coalesce(F.col(id_column).cast("long"), F.lit(-(2**63)))
    rows = docs.select(id_column, F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"), place.alias("place"))
    runs = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(rows.select(F.percentile_approx("place", [n / runs for n in range(1, runs)])).first()[0] or []))
    run = F.size(F.filter(F.lit(cuts) if cuts else F.array().cast("array<bigint>"), lambda cut: cut > F.col("place")))
    firsts = [tuple(r) for r in rows.groupBy(run.alias("run")).agg(F.max("place").alias("first")).orderBy("run").collect()]
    follows = spark.createDataFrame([(first, before) for (before, _), (_, first) in zip(firsts, firsts[1:] + firsts[:1])], "place long, before int")
    own = F.struct(run.alias("run"), F.lit(False).alias("guest"))
    guest = F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("run"), F.lit(True).alias("guest")))
    dealt = (
        rows.join(F.broadcast(follows), "place", "left")  # a row for each run
        .select(id_column, "text", "place", F.inline(F.array_compact(F.array(own, guest))))
        .repartition(runs, "run").sortWithinPartitions("run", "guest", F.desc("place"), "text")
        .select(id_column, "text", "run", "guest")
    )
    schema = StructType([StructField(id_column, docs.schema[id_column].dataType), StructField(text_column, StringType()), StructField("next_text", StringType())])

    def pair(batches):
        last, found, size = None, [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if last and last[2] == row[2] and not last[3]:
                    found.append((*last[:2], row[1]))
                    size += len(row[1])
                last = row
                if size > SLICE_BYTES:
                    yield batch_of(schema.fieldNames(), *map(list, zip(*found)))
                    found, size = [], 0
        if found:
            yield batch_of(schema.fieldNames(), *map(list, zip(*found)))

    return dealt.mapInArrow(pair, schema)
