"""Find benchmark passages in documents by winnowed fingerprints.

A passage is ``span`` consecutive words of an item; an item of fewer words is
one passage. Every run of ``span`` words is represented by the least hash of
the shorter word groups it consists of. Neighbouring runs mostly share that
least hash, which is kept once for all of them. Equal runs have equal hashes,
so a document that holds a passage always shares a fingerprint with its item;
none can slip through. Shared fingerprints are then extended: the runs they
stand for are looked up word by word among the passages.

Passages found in the same items are one class, and documents with the same
classes get their list of items once. A phrase that is common in both tables
is therefore never paired item by item.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldsense.llm.common import documents, join_small, reliable, text_or_empty
from fieldsense.llm.similarity import with_row_hash
from fieldsense.sources.tables import read_table

#: Words of a passage.
SPAN = 10
#: What separates words: all ASCII characters but digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Rows that carry the number of words of a document through the join with all fingerprints; so many keys share them.
COUNTS = 1024


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, BETWEEN_WORDS), "")


def plain_words(text: Column) -> Column:
    """The words of a text with A to Z as a to z."""
    return words(F.translate(text, ascii_uppercase, ascii_lowercase))


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a ``value`` that is computed once, not at every use."""
    return F.transform(F.array(value), body)[0]


def combined(values: Column, width: int, join: Callable[[Column, Column], Column]) -> Column:
    """Every value joined with the ``width`` - 1 after it, by doubling; the last ones have fewer."""
    def further(v: Column) -> Column:
        return F.zip_with(v, F.slice(v, step + 1, F.size(v)), join)

    have = 1
    while have < width:
        step = min(have, width - have)
        values = bound(values, further)
        have += step
    return values


def fingerprints(tokens: Column, span: int) -> Column:
    """(span, first, last, hash) for every series of runs of ``span`` words with the same least hash; runs are named by their first word.

    Words are hashed in lower case, that of other letters than A to Z included, so words that count as equal have equal hashes.
    """
    group = 1 << max(0, (span + 1).bit_length() - 2)
    hashes = F.transform(tokens, lambda w: F.xxhash64(F.lower(w)))
    least = combined(combined(hashes, group, lambda a, b: F.xxhash64(a, b)), span - group + 1, lambda a, b: F.least(a, b))

    def series(m: Column) -> Column:
        runs = F.size(m) - (span - 1)
        changes = F.filter(F.sequence(F.lit(0), runs - 1), lambda i: (i == 0) | (F.get(m, i) != F.get(m, i - 1)))
        return bound(changes, lambda c: F.transform(c, lambda first, i: F.struct(
            F.lit(span).alias("span"), first.alias("first"), (F.coalesce(F.get(c, i + 1), runs) - 1).alias("last"), F.get(m, first).alias("hash"))))

    none = F.array().cast("array<struct<span:int,first:int,last:int,hash:bigint>>")
    return F.when(F.size(tokens) >= span, bound(least, series)).otherwise(none)


def run_digest(tokens: Column, first: Column, span: Column) -> Column:
    return F.unhex(F.md5(F.array_join(F.slice(tokens, first + 1, span), " ")))


def passages(items: DataFrame, span: int) -> DataFrame:
    """(span, digest, item, hash) for every passage of ``items`` (item_id, text); hash is its fingerprint."""
    split = items.select(F.col("item_id").cast("string").alias("item"), plain_words(text_or_empty()).alias("words")).where("size(words) > 0")
    sized = reliable(split.withColumn("span", F.least(F.size("words"), F.lit(span))))
    found = None
    for (n,) in sized.select("span").distinct().collect():  # at most ``span`` different values
        runs = sized.where(F.col("span") == n).select("item", "words", F.explode(fingerprints(F.col("words"), n)).alias("f"))
        runs = runs.select(F.lit(n).alias("span"), "item", "f.hash", F.explode(F.transform(
            F.sequence("f.first", "f.last"), lambda i: run_digest(F.col("words"), i, F.lit(n)))).alias("digest"))
        found = runs if found is None else found.union(runs)
    if found is None:
        found = sized.select("span", "item", F.lit(0).cast("long").alias("hash"), F.lit(b"").alias("digest"))
    return reliable(found.distinct())


def find_leaks(docs: DataFrame, items: DataFrame, span: int = SPAN) -> DataFrame:
    """Which words of ``docs`` (doc_id, text) lie in passages of ``items`` (item_id, text), and of which items.

    One row per document: doc_id, n_words, spans (first word and end of
    every longest run of such words, in order) and items (ids of the items
    whose passages occur, as text, sorted). Null texts have no words. Items
    without words have no passages; those without item_id mark words but are
    not listed. Repeated rows each get their result. With no items, or none
    found, both arrays are empty. A document's list of items must fit one row.
    """
    docs = with_row_hash(docs.select("doc_id", "text"))
    known = passages(items, span)
    spans = sorted(r[0] for r in known.select("span").distinct().collect())
    sign = [F.count("item"), F.sum(F.xxhash64("item").cast("decimal(20,0)")), F.bit_xor(F.xxhash64("item"))]
    alike = reliable(known.select("digest", "item").distinct().groupBy("digest").agg(F.struct(*sign).alias("sign"))
                     .withColumn("class", F.min("digest").over(Window.partitionBy("sign"))).drop("sign"))

    def marks(tokens: Column) -> Column:
        count = F.struct(F.lit(0).alias("span"), F.size(tokens).alias("first"), F.lit(0).alias("last"), F.pmod("row", F.lit(COUNTS)).alias("hash"))
        return F.concat(F.array(count), *[fingerprints(tokens, n) for n in spans])

    runs = docs.select("doc_id", "row", F.explode(bound(words(text_or_empty()), marks)).alias("f")).select("doc_id", "row", "f.*")
    wanted = known.select("span", "hash").union(docs.sparkSession.range(COUNTS).select(F.lit(0), "id"))
    hits = join_small(runs, reliable(wanted.distinct()), ["span", "hash"])
    hits = reliable(hits.groupBy("doc_id", "row").agg(
        F.count_if(F.col("span") == 0).cast("int").alias("times"), F.max(F.when(F.col("span") == 0, F.col("first"))).cast("long").alias("n_words"),
        F.collect_set(F.when(F.col("span") > 0, F.struct("span", "first", "last"))).alias("hits")))

    def looked_up(tokens: Column) -> Column:
        return F.flatten(F.transform("hits", lambda h: F.transform(F.sequence(h["first"], h["last"]), lambda i: F.struct(
            i.alias("first"), (i + h["span"]).alias("end"), run_digest(tokens, i, h["span"]).alias("digest")))))

    near = join_small(docs, hits.where("size(hits) > 0").select("doc_id", "row", "hits"), ["doc_id", "row"]).select(
        "doc_id", "row", F.explode(bound(plain_words(text_or_empty()), looked_up)).alias("f"))
    near = join_small(near.select("doc_id", "row", "f.*"), alike, ["digest"]).repartition("doc_id", "row")
    before = Window.partitionBy("doc_id", "row").orderBy("first", "end")
    gap = F.coalesce(F.col("first") > F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    series = near.withColumn("gap", gap.cast("int")).withColumn("series", F.sum("gap").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    series = series.groupBy("doc_id", "row", "series").agg(F.min("first").alias("first"), F.max("end").alias("end"), F.collect_set("class").alias("classes"))
    found = reliable(series.groupBy("doc_id", "row").agg(
        F.array_sort(F.collect_list(F.struct("first", "end"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("classes")))).alias("classes")))

    lists = found.select("classes").distinct().select("classes", F.explode("classes").alias("digest"))
    lists = reliable(lists.join(known.select("digest", "item"), "digest").groupBy("classes").agg(F.array_sort(F.collect_set("item")).alias("items")))
    found = reliable(join_small(found, lists, ["classes"]).drop("classes"))
    each = hits.select("doc_id", "row", "n_words", F.explode(F.array_repeat(F.lit(1), F.col("times"))))
    empty = F.array().cast("array<struct<first:int,end:int>>"), F.array().cast("array<string>")
    return join_small(each, found, ["doc_id", "row"], "left").select(
        "doc_id", "n_words", F.coalesce("spans", empty[0]).alias("spans"), F.coalesce("items", empty[1]).alias("items"))


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and a digest of the items they are from."""
    found = find_leaks(documents(spark, folder), read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
