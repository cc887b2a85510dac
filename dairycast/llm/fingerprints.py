"""Fingerprint texts by consistent weighted sampling of their words.

A word's weight is how often the text has it.  Each word competes in the slot
that its hash names, with a value drawn from two gamma variables and a uniform
one that depend on the word alone; the smallest value wins, and the slot keeps
a mark of the winner and its quantised weight.  Two texts then agree in a slot
with the probability of their generalised Jaccard similarity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dairycast.llm.common import let, range_bucket

SLOTS = 128
#: A word's weight is dealt out in parts of up to so much, each a term of its own, so that no word rules a slot.
PART = 4
#: Bytes from which a stretch without a space is no single word.
LONG_WORD = 48


def weighted_words(text: Column) -> Column:
    """Array of (hash, weight) of the text's distinct words, lower-cased and parted by spaces or line ends.

    A long stretch without a space, as in Chinese or Thai, counts as all its sequences of four characters.
    """
    words = F.array_remove(F.split(F.replace(F.lower(text), F.lit("\n"), F.lit(" ")), " "), "")
    long = lambda w: F.octet_length(w) > LONG_WORD
    pieces = lambda w: F.when(long(w), F.regexp_extract_all(w, F.lit("(?s)(?=(.{4}))"), F.lit(1))).otherwise(F.array(w))
    terms_of = lambda all_words: F.when(F.exists(all_words, long), F.flatten(F.transform(all_words, pieces))).otherwise(all_words)
    hashes = F.sort_array(F.transform(let(words, terms_of), lambda w: F.xxhash64(w)))
    firsts = lambda h: F.filter(F.sequence(F.lit(0), F.size(h) - 1), lambda i: (i == 0) | (F.get(h, i) != F.get(h, i - 1)))
    terms = lambda h: let(firsts(h), lambda at: F.transform(
        at, lambda i, k: F.struct(F.get(h, i).alias("word"), (F.coalesce(F.get(at, k + 1), F.size(h)) - i).alias("weight"))
    ))
    return let(hashes, lambda h: F.when(F.size(h) > 0, terms(h)))


def _uniform(bits: str, shift: int) -> Column:
    """20 bits of a hash as a number between 0 and 1, ends excluded."""
    return (F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit(0xFFFFF)) + F.lit(0.5)) * F.lit(2.0**-20)


def signatures(df: DataFrame, keys: list[str], text: str) -> DataFrame:
    """The ``marks`` of each row's text: slot * 65536 + mark of every slot that a word won, by slot.

    ``keys`` must tell the rows apart.  Where ``df`` is partitioned by some of
    them nothing is shuffled.  Rows whose text is null or has no word are
    missing from the result.
    """
    drawn = (
        df.select(*keys, F.inline(weighted_words(F.col(text))))
        .select(*keys, "word", "weight", F.explode(F.sequence(F.lit(0), F.col("weight") - 1, F.lit(PART))).alias("before"))
        .select(*keys, F.xxhash64("word", "before").alias("word"), F.least(F.lit(PART), F.col("weight") - F.col("before")).alias("weight"))
        .select(*keys, "word", F.log("weight").alias("weight"), F.xxhash64("word", F.lit(1)).alias("a"), F.xxhash64("word", F.lit(2)).alias("b"))
        .select(
            *keys, "word", "weight", F.pmod("b", F.lit(SLOTS)).cast("int").alias("slot"),
            (-F.log(_uniform("a", 0) * _uniform("a", 20))).alias("rate"), _uniform("a", 40).alias("shift"),
            F.log(-F.log(_uniform("b", 10) * _uniform("b", 30))).alias("scale"),
        )
        .withColumn("step", F.floor(F.col("weight") / F.col("rate") + F.col("shift")))
    )
    value = F.col("scale") - F.col("rate") * (F.col("step") - F.col("shift") + 1)
    mark = (F.shiftrightunsigned("word", 40) + F.col("step")).bitwiseAND(F.lit(0xFFFF))
    best = F.min(F.shiftleft(((value + 512) * F.lit(2.0**36)).cast("long"), 16).bitwiseOR(mark))
    won = drawn.groupBy(*keys, "slot").agg((F.col("slot") * 65536 + best.bitwiseAND(F.lit(0xFFFF)).cast("int")).alias("mark"))
    return won.groupBy(*keys).agg(F.sort_array(F.collect_list("mark")).alias("marks"))


def as_text(marks: Column) -> Column:
    """The signature in hex, six digits a slot."""
    return F.array_join(F.transform(marks, lambda x: F.lpad(F.lower(F.hex(x)), 6, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """Share of slots in which two signatures agree, of those that either fills; 1 if neither has any."""
    slots = lambda marks: F.transform(marks, lambda x: F.shiftright(x, 16))
    filled = F.size(F.array_union(slots(one), slots(other)))
    return F.when(filled == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / filled)


def fingerprint_edits(docs: DataFrame, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each text, and the text with its last quarter replaced by the start of the next one.

    The next document is that with the next larger ``row_id``, the first one
    after the last.  Rows are dealt out by ranges of ``row_id``, each with a
    copy of the row that follows it, so the texts are shuffled once and no
    range is more than a fraction of the table.  ``row_id`` must be a unique
    number, and rows without one are left out; a null text is empty; no documents give no rows.  Returns
    ``row_id``, ``n_chars``, ``edited_sha256``, ``marks``, ``edited_marks`` and
    ``next_marks``.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(row_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).where("id is not null")
    bounds = sorted(set(rows.approxQuantile("id", [i / ranges for i in range(1, ranges)], 0.25 / ranges)))
    rows = rows.withColumn("range", range_bucket(F.col("id"), bounds))
    firsts = [(r["id"], r["range"]) for r in rows.groupBy("range").agg(F.min("id").alias("id")).orderBy("range").collect()]
    follows = {first: before for (first, _), (_, before) in zip(firsts, firsts[-1:] + firsts[:-1], strict=True)}
    copies = F.create_map(*[F.lit(x) for pair in follows.items() for x in pair]) if follows else F.lit(None).cast("map<bigint,int>")
    dealt = rows.withColumn("also", F.try_element_at(copies, F.col("id"))).select(
        "id", "text", F.inline(F.array_compact(F.array(
            F.struct(F.col("range").alias("part"), F.lit(False).alias("copy")),
            F.when(F.col("also").isNotNull(), F.struct(F.col("also").alias("part"), F.lit(True).alias("copy"))),
        ))),
    ).where("part is not null")
    order = Window.partitionBy("part").orderBy("copy", "id")
    size = F.char_length("text")
    cut = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - cut), F.substring("following", F.lit(1), cut))
    texts = dealt.withColumn("following", F.lead("text").over(order)).select(
        "part", "copy", "id", size.cast("long").alias("n_chars"), "text", F.when(~F.col("copy"), edited).alias("edited_text")
    )
    both = texts.select("part", "copy", "id", F.explode(F.array(
        F.struct(F.lit(False).alias("edited"), "text"), F.struct(F.lit(True).alias("edited"), F.col("edited_text").alias("text")),
    )).alias("_one")).select("part", "copy", "id", "_one.*")
    marks = signatures(both, ["part", "copy", "id", "edited"], "text").groupBy("part", "copy", "id").agg(
        F.max(F.when(~F.col("edited"), F.col("marks"))).alias("marks"), F.max(F.when(F.col("edited"), F.col("marks"))).alias("edited_marks"),
    )
    none = F.array().cast("array<int>")
    sizes = texts.select("part", "copy", "id", "n_chars", F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"))
    return (
        sizes.join(marks, ["part", "copy", "id"], "left")
        .withColumns({c: F.coalesce(c, none) for c in ("marks", "edited_marks")})
        .withColumn("next_marks", F.lead("marks").over(order))
        .where(~F.col("copy"))
        .select(F.col("id").alias(row_id), "n_chars", "edited_sha256", "marks", "edited_marks", "next_marks")
    )
