"""Score text quality with zstandard dictionaries built from good and bad labelled texts.

A text that resembles the good examples compresses better with their
dictionary. The difference of the two compressed sizes, divided by their
sum, is turned into a probability by a logistic curve that is fitted on
labelled texts outside the dictionaries. Texts are compressed in short
pieces, so that the dictionaries count as much at the end of a long text as
at its start.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fieldsense.llm.common import documents, text_or_empty
from fieldsense.session import ship_package
from fieldsense.sources.tables import read_table

DICTIONARY_BYTES = 32_768
EXAMPLE_BYTES = 2048
PIECE_BYTES = 512
LEVEL = 3
#: The model is fitted on at most so many labelled texts of each class, none longer than LONGEST_FITTED bytes.
FITTED_PER_CLASS = 4000
LONGEST_FITTED = 32_768
KEEP_AT = 0.7


def _pieces(text: str, size: int) -> list[bytes]:
    data = text.encode("utf-8", "replace")
    return [data[i:i + size] for i in range(0, max(len(data), 1), size)]


def build_dictionary(texts: list[str], size: int) -> bytes:
    """A dictionary of at most ``size`` bytes of what recurs in ``texts``."""
    import zstandard

    examples = [p for t in texts for p in _pieces(t, EXAMPLE_BYTES)]
    try:
        return zstandard.train_dictionary(size, examples).as_bytes()
    except zstandard.ZstdError:  # too little to choose from: all of it
        return b"".join(examples)[-size:]


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of both classes and the logistic curve over the size difference (in percent)."""

    good: bytes
    bad: bytes
    offset: float = 0.0
    slope: float = 1.0

    def scorer(self):
        """A function from a text to its score between 0 and 1."""
        import zstandard

        packers = [zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False)
                   for d in (self.bad, self.good)]

        def score(text: str) -> float:
            pieces = _pieces(text, PIECE_BYTES)
            bad, good = (sum(len(p.compress(x)) for x in pieces) for p in packers)
            z = self.offset + self.slope * 100 * (bad - good) / (bad + good)
            return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))

        return score


def calibrate(differences: list[float], labels: list[int]) -> tuple[float, float]:
    """Offset and slope of the logistic curve that fits best, with a slight pull to slope 1; halved Newton steps where whole ones overshoot."""
    x, y = np.column_stack([np.ones(len(differences)), differences]), np.asarray(labels, float)
    prior = w = np.array([0.0, 1.0])

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float(np.sum(np.logaddexp(0, z) - y * z) + 0.05 * np.sum((w - prior) ** 2))

    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (y - p) - 0.1 * (w - prior))
        size = next((2.0 ** -k for k in range(30) if loss(w + 2.0 ** -k * step) < loss(w)), 0.0)
        if not size:
            break
        w = w + size * step
    return float(w[0]), float(w[1])


def fit(examples: list[tuple[int, str, int]]) -> QualityModel | None:
    """Model of (id, text, label) rows; None unless both labels occur.

    Two thirds of the rows make the dictionaries, the others the curve.
    """
    part = {i: zlib.crc32(f"part {i}".encode()) % 3 for i, _, _ in examples}
    texts = {q: [t for i, t, label in examples if label == q and part[i]] or [t for _, t, label in examples if label == q] for q in (0, 1)}
    if not texts[0] or not texts[1]:
        return None
    # equally large ones, a quarter of the smaller class at most
    size = min(DICTIONARY_BYTES, max(1024, min(sum(map(len, t)) for t in texts.values()) // 4))
    model = QualityModel(build_dictionary(texts[1], size), build_dictionary(texts[0], size))
    score = model.scorer()
    rest = [(t, label) for i, t, label in examples if not part[i]]
    odds = [np.log(p / (1 - p)) for p in (score(t) for t, _ in rest)]
    return QualityModel(model.good, model.bad, *calibrate(odds, [label for _, label in rest])) if rest else model


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit on a bounded sample of labelled documents, chosen by a hash of their ids."""
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    order = F.xxhash64("doc_id", F.lit("fit"))
    chosen = None
    for q in (0, 1):
        some = known.where(F.col("quality") == q).select("doc_id", "quality").orderBy(order, "doc_id").limit(FITTED_PER_CLASS)
        chosen = some if chosen is None else chosen.unionByName(some)
    texts = docs.select("doc_id", text_or_empty().alias("text")).where(F.octet_length("text") <= LONGEST_FITTED)
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality").collect()  # at most FITTED_PER_CLASS a class
    return fit(sorted((r[0], r[1], r[2]) for r in rows))


def score_quality(docs: DataFrame, model: QualityModel | None, name: str = "score") -> DataFrame:
    """``docs`` with a score from 0 (bad) to 1 (good) in column ``name``; without a model every score is 0.5.

    Null texts are scored as empty. An existing column ``name`` is replaced.
    """
    if model is None:
        return docs.withColumn(name, F.lit(0.5))
    ship_package(docs.sparkSession)
    docs = docs.drop(name)

    def scored(batches):
        score = model.scorer()
        at = docs_columns.index("text")
        for b in batches:
            scores = pa.array([score(t.as_py() or "") for t in b.column(at)], pa.float64())
            yield pa.RecordBatch.from_arrays([*b.columns, scores], [*docs_columns, name])

    docs_columns = docs.columns
    return docs.mapInArrow(scored, StructType([*docs.schema.fields, StructField(name, DoubleType())]))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out quarter."""
    docs = documents(spark, folder)
    scored = score_quality(docs.select("doc_id", "text"), learn(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= KEEP_AT).cast("int").alias("predicted"))
