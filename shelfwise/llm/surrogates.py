"""Replacing personal data with surrogates of the same kind.

A surrogate is derived from a secret key and the entity, so that an entity
becomes the same surrogate in every text and nobody without the key can lead
it back.  Digits become digits, vowels vowels and consonants consonants of the
same script and case; names keep the ending that carries their gender.
Surrogates that two entities would share, or that are themselves an entity of
the corpus, are drawn again.  Everything runs in Spark's own functions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.session import scratch_path

#: Titles after which capitalised words are a person's name.
TITLES = (
    "Mr|Mrs|Ms|Miss|Mx|Sir|Lady|Lord|Rev|Dr|Dra|Prof|Professor|Professorin|Doctor|Doctora|Doktor|Docteur|Professeur|Profesor|Profesora"
    "|Herr|Herrn|Frau|Monsieur|Madame|Mademoiselle|Mme|Mlle|M(?=\\.)|Señor|Señora|Señorita|Sr|Sra|Srta|Don|Doña|Г-н|Г-жа"
)
#: A part of a name: a word or an initial, with small words before it as in "von Berg".
NAME_PART = r"(?:(?:von|van|vom|zu|zum|zur|der|den|ten|de|del|della|di|da|dos|du|la|le|y) ){0,3}\p{Lu}(?:[\p{L}'’-]{1,40}|\.)"

#: What counts as personal data or as a secret.  Each starts where no ASCII
#: word goes on.  Cheap conditions come first, so that most words are passed
#: over quickly, and no part can run over a long text more than once.
PATTERNS = {
    "email": r"(?<![.%+-])[\w.%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "phone": r"(?<!\+)\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)",
    "address": r"(?<!\.)(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)",
    "card": r"(?<![.-])(?:\d{4}[ -]?){3}\d{1,7}(?![\w-])",
    "access key": r"A(?:KIA|SIA)[0-9A-Z]{16}(?!\w)",
    "secret": r"(?<=[=:]\s{0,2}[\"']?)(?<=(?i:password|passwd|secret|token|api_key)\s{0,2}[=:]\s{0,2}[\"']?)"
    r"(?=\S{8}|\S*[\d!#$%&*?@^])(?:(?<=\")[^\s\"]{5,}+|(?<=')[^\s']{5,}+|(?<![\"'])\S{5,}+)",  # all up to a space or the closing quote
    "phone in pairs": r"(?<!\+)\+\d{1,3}[ .-]?(?:\(0\) ?)?\d{1,3}(?:[ .-]\d{2}){3,5}(?![\w-])",
    "national phone": r"(?=[(\d])(?<![.+-])(?:"
    r"(?:1[ .-])?(?:\(\d{2,5}\) ?|\d{3}[ .-])\d{3,4}[ .-]?\d{4}"  # (310) 555-0100, 310-555-0100
    r"|0\d(?:[ .-]\d{2}){4}|[6-9]\d{2}(?: \d{2}){3}"  # 01 23 45 67 89, 612 34 56 78
    r"|\(?0\d{2,4}(?:\) ?|[ /-])\d{3,4}[ -]?\d{3,5}"  # 030 1234567, 0171/1234567, 020 7946 0958
    r")(?![\w-]|\.\d)",
    "name": rf"(?<= )(?=[\p{{Lu}}vztdly])(?<=(?<!\w)(?:{TITLES})\.? )(?!(?:{TITLES})\b){NAME_PART}(?: {NAME_PART}){{0,7}}",
}
ANY = r"(?<!\w)(?:" + "|".join(PATTERNS.values()) + ")"

#: Letters that take each other's place, by script.
LETTERS = {
    "vowels": "aeiou",
    "consonants": "bcdfghjklmnpqrstvwxz",
    "Greek vowels": "αεηιουω",
    "Greek consonants": "βγδζθκλμνξπρστφχψ",
    "Cyrillic vowels": "аеиоуыэюя",
    "Cyrillic consonants": "бвгджзклмнпрстфхцчшщ",
}
#: From this draw on, surrogates get longer, since all short ones may be taken.
LENGTHEN = 6
MOST_DRAWS = 24


def surrogate(entity: Column, key: str, draw: Column) -> Column:
    """The surrogate of an entity at a draw, counted from 0.  Entities that
    differ in letter case alone get surrogates that do so too."""
    digest = F.sha2(F.concat_ws("\u0000", F.lit(key), draw.cast("string"), F.lower(entity)), 512)

    def from_digest(digest: Column) -> Column:
        def number(place: Column) -> Column:
            return F.conv(F.substring(digest, place * 5 % 121 + 1, F.lit(7)), 16, 10).cast("long")

        def letter(char: Column, place: Column) -> Column:
            small = F.lower(char)
            new = F.when(char.rlike("^[0-9]$"), (number(place) % 10).cast("string"))
            new = new.when(entity.rlike("^[0-9a-f]{16,}$"), F.substring(F.lit("abcdef"), (number(place) % 6 + 1).cast("int"), F.lit(1)))
            for letters in LETTERS.values():
                new = new.when(F.instr(F.lit(letters), small) > 0, F.substring(F.lit(letters), (number(place) % len(letters) + 1).cast("int"), F.lit(1)))
            return F.when(char != small, F.upper(new.otherwise(char))).otherwise(new.otherwise(char))

        def changed(part: Column, kept_start: int = 0, kept_end: int = 0) -> Column:
            chars = F.split(part, "")
            last = F.size(chars) - kept_end
            return F.array_join(F.transform(chars, lambda c, i: F.when((i < kept_start) | (i >= last), c).otherwise(letter(c, i))), "")

        longer = F.when(draw >= LENGTHEN, F.translate(F.substring(digest, F.lit(90), draw - LENGTHEN + 1), "0123456789", "ghijklmnop")).otherwise("")
        user, host = F.substring_index(entity, "@", 1), F.substring_index(entity, "@", -1)
        top = F.substring_index(host, ".", -1)
        chars, a_letter = F.split(entity, ""), lambda char: F.coalesce(char.rlike(r"^\p{L}$"), F.lit(False))
        ends_word = lambda i: (i > 0) & a_letter(F.get(chars, i - 1)) & ~a_letter(F.get(chars, i + 1))
        name = F.array_join(F.transform(chars, lambda c, i: F.when(ends_word(i), c).otherwise(letter(c, i))), "")
        return (
            F.when(entity.rlike(r"^[\w.%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+$"), F.concat(changed(user), longer, F.lit("@"), changed(F.substring_index(host, ".", 1)), F.lit(".example."), top))
            .when(entity.rlike(r"^(\d{1,3}\.){3}\d{1,3}$"), F.array_join(F.array(*[(number(F.lit(n)) % 254 + 1).cast("string") for n in range(4)]), "."))
            .when(entity.startswith("+"), changed(entity, 2))
            .when(entity.rlike("^A[KS]IA[0-9A-Z]{16}$"), changed(entity, 4))
            .when(entity.rlike(r"^[\d ()./-]+$"), changed(entity, 1))
            .when(entity.rlike(r"^(\p{Ll}+ )*\p{Lu}[\p{L}'’. -]*$"), F.concat(F.substring(name, F.lit(1), F.length(name) - 1), longer, F.substring(name, F.length(name), F.lit(1))))
            .otherwise(F.concat(changed(entity), longer))
        )

    return F.transform(F.array(digest), from_digest)[0]


def border(key: str) -> str:
    """What is put on both sides of an entity; no text has it by chance."""
    return "\u0001" + hashlib.sha256(f"border {key}".encode()).hexdigest()[:24] + "\u0001"


def drawn_again(spark: SparkSession, found: DataFrame, key: str) -> DataFrame:
    """``entity`` (in lower case) and ``draw`` of the entities whose first
    surrogate is taken.  ``found`` has a ``spelling`` for every occurrence;
    each distinct entity is looked at once, however many texts have it."""
    known = found.groupBy(F.lower("spelling").alias("entity")).agg(F.min("spelling").alias("spelling"), F.lit(0).alias("draw"))
    for _ in range(MOST_DRAWS):
        path = scratch_path(spark, "entities")
        known.withColumn("new", F.lower(surrogate(F.col("spelling"), key, F.col("draw")))).write.parquet(path)
        known = spark.read.parquet(path)
        # Whoever has drawn more often gives way last, so that a draw once settled stays.
        order = Window.partitionBy("new").orderBy(F.desc("draw"), "entity")
        real = known.select(F.col("entity").alias("new"), F.lit(True).alias("real"))
        judged = known.withColumn("place", F.row_number().over(order)).join(real, "new", "left")
        taken = (F.col("place") > 1) | F.col("real").isNotNull()
        if judged.where(taken).isEmpty():
            break
        known = judged.select("entity", "spelling", (F.col("draw") + taken.cast("int")).alias("draw"))
    else:
        raise RuntimeError("no free surrogate was found for some entities")
    return known.where("draw > 0").select("entity", "draw")


def replace_entities(spark: SparkSession, docs: DataFrame, key: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with a surrogate in the place of every entity in the text.

    All rows and columns stay, in any number and order; null and empty texts
    stay as they are, and repeated rows are changed alike.  The texts are
    searched once and stored below the shared checkpoint folder with their
    entities between borders.
    """
    side = border(key)
    path = scratch_path(spark, "bordered")
    docs.withColumn(text_column, F.regexp_replace(text_column, f"({ANY})", f"{side}$1{side}")).write.parquet(path)
    rows = spark.read.parquet(path)

    text = F.col(text_column)
    parts = F.split(text, side, -1)  # every second one is an entity
    spellings = F.filter(parts, lambda _, n: n % 2 == 1)
    hit = rows.where(text.contains(side)).select(F.col(id_column).alias("id"), F.explode(spellings).alias("spelling"))
    again = drawn_again(spark, hit, key)
    draws, no_draws = "_" * (1 + max(map(len, rows.columns))), F.create_map().cast("map<string,int>")
    if again.isEmpty():
        rows = rows.withColumn(draws, no_draws)
    else:  # Only these texts need to know.  Once they are stored, Spark knows how few they are.
        path = scratch_path(spark, "draws")
        of_text = F.map_from_entries(F.collect_set(F.struct("entity", "draw")))
        hit.select("id", F.lower("spelling").alias("entity")).join(again, "entity").groupBy("id").agg(of_text.alias(draws)).write.parquet(path)
        by_text = spark.read.parquet(path).withColumnRenamed("id", draws + "id")
        rows = rows.join(by_text, F.col(id_column).eqNullSafe(F.col(draws + "id")), "left")
    draw = lambda entity: F.coalesce(F.try_element_at(F.coalesce(draws, no_draws), F.lower(entity)), F.lit(0))
    new = F.transform(parts, lambda part, n: F.when(n % 2 == 1, surrogate(part, key, draw(part))).otherwise(part))
    return rows.withColumn(text_column, F.when(text.contains(side), F.array_join(new, "")).otherwise(text)).select(*docs.columns)
