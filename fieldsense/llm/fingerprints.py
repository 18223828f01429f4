"""Fingerprint documents so that two versions show which paragraphs differ.

A fingerprint is an invertible Bloom lookup table: every paragraph digest is
added to three cells, which keep the number of digests and their XOR.
Subtracting two tables cancels common paragraphs. A cell that is left with a
single digest gives it away; taking that one out frees others, until all
differing digests are known. If that fails, the digests are dealt to parts
with a table each. A part that fails is tried again in larger tables, with its
digests in other cells, and at last its digests are compared one by one.
Everything runs in built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldsense.llm.common import documents, text_or_empty

#: A paragraph is a line; long ones end with the first sentence that ends after 250 characters.
PARAGRAPH = r"[^\n]{250,}?[.!?] |[^\n]+"
#: Cells in each third of a table.
THIRD = 8
#: Digests that a part takes on average.
PART_LOAD = 8
#: Cells in each third of a part's table, by attempt (powers of two).
PART_THIRDS = (THIRD, 2 * THIRD, 4 * THIRD)
#: Peeling tables of these sizes hardly ever needs more rounds, but when it fails.
ROUNDS = 8
#: Documents in one range of ids.
RANGE_ROWS = 20_000


def paragraph_digests(text: Column) -> Column:
    """Distinct digests: 12 bits that check the others, 36 hashed bits, and the paragraph's length (up to 65,535) in 16 bits."""
    hashed = F.transform(F.regexp_extract_all(text, F.lit(PARAGRAPH), F.lit(0)), lambda p: F.shiftleft(
        F.xxhash64(p).bitwiseAND(F.lit((1 << 36) - 1)), 16).bitwiseOR(F.least(F.length(p), F.lit(65535)).cast("long")))
    return F.array_distinct(F.transform(hashed, lambda d: d.bitwiseOR(_check(d))))


def _check(digest: Column) -> Column:
    """The upper 12 bits that belong to the lower 52; they tell a single digest from the XOR of several."""
    return F.shiftleft(F.xxhash64(digest.bitwiseAND(F.lit((1 << 52) - 1))), 52)


def _slot(digest: Column, third: Column, cells: int, attempt: int) -> Column:
    """Cell of the digest within a third (0, 1, 2) of the table; every attempt places digests anew."""
    bits = F.xxhash64(digest, F.lit(attempt)) if attempt else digest
    return F.call_function("shiftrightunsigned", bits, F.lit(16) + third * (cells.bit_length() - 1)).bitwiseAND(F.lit(cells - 1))


def _empty() -> Column:
    return F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("x"))


def _positions(cells: int) -> Column:
    return F.array(*[F.struct(F.lit(t).alias("third"), F.lit(i).cast("long").alias("slot")) for t in range(3) for i in range(cells)])


def table(digests: Column, third: int = THIRD, attempt: int = 0) -> Column:
    """Cells (n, x) of the digests, ``third`` of them in each third."""
    return F.transform(_positions(third), lambda p: F.aggregate(digests, _empty(), lambda c, d: F.when(
        _slot(d, p["third"], third, attempt) == p["slot"], F.struct((c["n"] + 1).alias("n"), c["x"].bitwiseXOR(d).alias("x"))).otherwise(c)))


def subtract(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: F.struct((x["n"] - y["n"]).alias("n"), x["x"].bitwiseXOR(y["x"]).alias("x")))


def peel(cells: Column, third: int = THIRD, attempt: int = 0) -> Column:
    """Digests that a difference of tables holds; null if it can't be resolved."""
    at = _positions(third)
    none = F.array().cast("array<struct<n:int,x:bigint>>")

    def look(cells: Column, found: Column) -> Column:
        """Collect the digests that are alone in a cell."""
        single = F.zip_with(cells, at, lambda c, p: F.when(
            (F.abs(c["n"]) == 1) & (_slot(c["x"], p["third"], third, attempt) == p["slot"]) & (_check(c["x"]) == c["x"].bitwiseAND(F.lit(-1 << 52))), c))
        return F.struct(cells.alias("cells"), found.alias("found"), F.array_distinct(F.filter(single, lambda c: c.isNotNull())).alias("new"),
                        F.lit(True).alias("on"))

    def take_out(state: Column) -> Column:
        """Subtract the collected digests from all their cells."""
        rest = F.zip_with(state["cells"], at, lambda c, p: F.aggregate(state["new"], c, lambda left, d: F.when(
            _slot(d["x"], p["third"], third, attempt) == p["slot"],
            F.struct((left["n"] - d["n"]).alias("n"), left["x"].bitwiseXOR(d["x"]).alias("x"))).otherwise(left)))
        return F.struct(rest.alias("cells"), F.concat(state["found"], state["new"]).alias("found"), none.alias("new"), F.lit(True).alias("on"))

    def step(state: Column, i: Column) -> Column:
        stop = F.struct(state["cells"].alias("cells"), state["found"].alias("found"), none.alias("new"), F.lit(False).alias("on"))
        return (F.when(~state["on"], state).when(i % 2 == 0, look(state["cells"], state["found"]))
                .when(F.size(state["new"]) == 0, stop).otherwise(take_out(state)))

    start = F.struct(cells.alias("cells"), none.alias("found"), none.alias("new"), F.lit(True).alias("on"))

    def resolved(end: Column) -> Column:
        # an XOR that passed for a digest is taken out once and, as the rest resolves, put back once
        real = F.filter(end["found"], lambda d: ~F.array_contains(end["found"], F.struct((-d["n"]).alias("n"), d["x"].alias("x"))))
        return F.when(F.forall(end["cells"], lambda c: (c["n"] == 0) & (c["x"] == 0)), F.transform(real, lambda d: d["x"]))

    return F.aggregate(F.sequence(F.lit(0), F.lit(2 * ROUNDS - 1)), start, step, resolved)


def _deal(a: Column, b: Column, load: Column, seed: int) -> Column:
    """Pairs (a, b) of shares that hold about ``load`` digests together; equal digests meet in one pair."""
    parts = F.greatest(F.ceil((F.size(a) + F.size(b)) / load), F.lit(1)).cast("long")

    def share(digests: Column, part: Column) -> Column:
        return F.filter(digests, lambda d: F.pmod(F.xxhash64(d, F.lit(seed)), parts) == part)

    return F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda i: F.struct(share(a, i).alias("a"), share(b, i).alias("b")))


def peel_in_parts(a: Column, b: Column) -> Column:
    """Differing digests, in parts of about ``PART_LOAD`` digests that are resolved independently.

    Digests are dealt to groups first and to parts within them, so that not
    every part has to look at all digests.
    """
    def differing(s: Column) -> Column:
        peeled = [peel(subtract(table(s["a"], third, i), table(s["b"], third, i)), third, i) for i, third in enumerate(PART_THIRDS)]
        return F.coalesce(*peeled, F.concat(F.array_except(s["a"], s["b"]), F.array_except(s["b"], s["a"])))

    groups = _deal(a, b, F.sqrt(PART_LOAD * (F.size(a) + F.size(b))), 101)
    parts = F.flatten(F.transform(groups, lambda g: _deal(g["a"], g["b"], F.lit(PART_LOAD), 102)))
    return F.flatten(F.transform(parts, differing))


def _chars(digests: Column) -> Column:
    return F.aggregate(digests, F.lit(0).cast("long"), lambda n, d: n + d.bitwiseAND(F.lit(65535)))


def likeness(a: Column, b: Column, table_a: Column, table_b: Column) -> Column:
    """Share of both texts' characters in common paragraphs, from the digests that differ.

    Without paragraphs on both sides it is 1.
    """
    total = _chars(a) + _chars(b)
    differing = F.coalesce(peel(subtract(table_a, table_b)), peel_in_parts(a, b))
    return F.when(total == 0, 1.0).otherwise(1 - _chars(differing) / total)


def as_text(cells: Column) -> Column:
    """A table as text: count and XOR of every cell in hexadecimal."""
    return F.array_join(F.transform(cells, lambda c: F.concat(F.hex(c["n"]), F.lit(":"), F.hex(c["x"]))), ",")


def with_next(df: DataFrame, key: str, columns: list[str], tie: str) -> DataFrame:
    """Each row beside ``next_<column>`` of the row with the next larger ``key``; the first follows the last.

    Rows are dealt by ranges of the key. The first row of a range is also
    sent to the range before, where it only serves as the last row's next.
    Null keys come first; rows with equal keys are ordered by ``tie``.
    """
    count, least, nulls = df.agg(F.count(F.lit(1)), F.min(key), F.count(F.when(F.col(key).isNull(), 1))).first()
    n = max(min(count // RANGE_ROWS, 2000), min(count // 500, df.sparkSession.sparkContext.defaultParallelism * 4))
    cuts = df.agg(F.percentile_approx(key, [(i + 1) / (n + 1) for i in range(n)], 20 * n)).first()[0] if n and least is not None else []
    cuts = sorted({c for c in cuts or [] if c > least or nulls})
    bounds = F.array(*[F.lit(c).cast("long") for c in cuts]) if cuts else F.array().cast("array<long>")
    own = F.coalesce(F.size(F.filter(bounds, lambda c: c <= F.col(key))), F.lit(0))
    is_first = F.col(key).isNull() if nulls else F.col(key) == F.lit(least)

    def place(part: Column, after: bool) -> Column:
        return F.struct(part.cast("int").alias("part"), F.lit(after).alias("after"))

    places = F.array(place(own, False), F.when(F.array_contains(bounds, F.col(key)), place(own - 1, True)),
                     F.when(is_first, place(F.lit(len(cuts)), True)))
    dealt = df.withColumn("__at", F.explode(F.filter(places, lambda p: p.isNotNull())))
    order = Window.partitionBy("__at.part").orderBy("__at.after", F.col(key).asc_nulls_first(), tie)
    found = dealt.select("*", F.lead(F.struct(*columns)).over(order).alias("__next")).where("not __at.after")
    return found.select(*df.columns, *[F.col(f"__next.{c}").alias(f"next_{c}") for c in columns])


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and of an edited version that ends like the next document begins.

    The last quarter of the text is replaced. Null texts are empty. Of the
    likenesses, one compares the document with its edited version, the other
    with the next document.
    """
    docs = documents(spark, folder).select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    docs = docs.withColumn("n_chars", F.length("text").cast("long")).withColumn("hash", F.xxhash64("text"))
    rows = with_next(docs, "doc_id", ["text"], "hash")
    cut = F.floor(F.col("n_chars") / 4).cast("int")
    rows = rows.withColumn("edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - cut), F.substring("next_text", F.lit(1), cut)))
    rows = rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), *[
        paragraph_digests(F.col(c)).alias(d) for c, d in (("text", "own"), ("edited", "changed"), ("next_text", "following"))])
    rows = rows.select("*", *[table(F.col(c)).alias(f"{c}_table") for c in ("own", "changed", "following")])

    def alike(other: str) -> Column:
        return likeness(F.col("own"), F.col(other), F.col("own_table"), F.col(f"{other}_table"))

    return rows.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("own_table")).alias("fingerprint"),
                       as_text(F.col("changed_table")).alias("edited_fingerprint"), alike("changed").alias("near_edited"),
                       alike("following").alias("near_next"))
