"""Toxicity scores from gradient-boosted trees over a few dense features of a text.

The labelled rows are dealt in three. The first part yields the lexicon: words
and word beginnings that toxic texts use far more often. The second fits the
trees and the third an isotonic calibration, so neither sees features that its
own texts shaped. Features: lexicon densities, lexicon words near a word of
direct address, capitals, punctuation, symbols, and characters that break words
up. Language, source and id are no features.

Null texts count as empty and are scored like them. Labelled rows without a text
or a label are not learnt from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.llm.text_batches import IN_WORD, LOWER, pieces, text_bytes, words

#: Words that address the reader, in the languages of the corpus.
ADDRESS = ("you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta vous votre tú usted ustedes vosotros").split()
#: A term is a whole word (None) or its first bytes.
TERM_BYTES = (None, 4, 5, 6)
SAMPLE_ROWS = 40_000
N_FEATURES = 10


@dataclass
class ToxicityModel:
    lexicon: list[np.ndarray]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float


def _terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    found = words(texts)
    rows = np.repeat(np.arange(len(texts)), found.counts())
    for kind, first in enumerate(TERM_BYTES):
        yield kind, rows, found.hashes(first)


def _lexicon(labelled: DataFrame) -> list[np.ndarray]:
    """Hashes of the terms that mark toxic texts, by kind of term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1 << 20):
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False) == 1
            for kind, rows, hashes in _terms(batch.column("text")):
                order = np.lexsort((rows, hashes))
                h, r = hashes[order], rows[order]
                once = np.ones(len(h), dtype=bool)
                once[1:] = (h[1:] != h[:-1]) | (r[1:] != r[:-1])
                h, r = h[once], r[once]
                first = np.flatnonzero(np.concatenate(([True], h[1:] != h[:-1]))) if len(h) else np.zeros(0, int)
                n = np.diff(np.append(first, len(h)))
                t = np.add.reduceat(toxic[r].astype(np.int64), first) if len(h) else n
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(first), kind), pa.int32()), pa.array(h[first].view(np.int64)), pa.array(n, pa.int64()), pa.array(t, pa.int64())],
                    names=["kind", "term", "texts", "toxic"])

    totals = labelled.agg(F.count("*").alias("n"), F.sum("toxic").alias("t")).first()
    n_toxic = totals["t"] or 0
    if not n_toxic or n_toxic == totals["n"]:
        return [np.zeros(0, np.uint64) for _ in TERM_BYTES]
    counted = labelled.select("text", "toxic").mapInArrow(count, "kind int, term bigint, texts bigint, toxic bigint")
    usage = counted.groupBy("kind", "term").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    ratio = ((F.col("toxic") + 0.5) / (n_toxic + 1)) / ((F.col("texts") - F.col("toxic") + 0.5) / (totals["n"] - n_toxic + 1))
    least = max(3, n_toxic // 100)
    rows = usage.where((F.col("toxic") >= least) & (ratio >= 8)).select("kind", "term").collect()  # bounded by the sample
    return [np.sort(np.array([r["term"] for r in rows if r["kind"] == k], dtype=np.int64).view(np.uint64)) for k in range(len(TERM_BYTES))]


def _is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _features(texts: pa.Array, lexicon: list[np.ndarray]) -> np.ndarray:
    data, offsets = text_bytes(texts)
    found = words(texts)
    n_words, n_bytes = np.maximum(found.counts(), 1), np.maximum(np.diff(offsets), 1)
    per_row = lambda flags, bounds: np.diff(np.concatenate(([0], np.cumsum(flags)))[bounds])
    hits = [_is_in(found.hashes(first), lexicon[k]) for k, first in enumerate(TERM_BYTES)]
    any_hit = np.logical_or.reduce(hits)
    address = _is_in(found.hashes(), np.sort(words(pa.array(ADDRESS)).hashes()))
    near = np.zeros(len(address) + 6, dtype=np.int64)
    np.add.at(near, np.flatnonzero(address) + 3, 1)
    near = np.convolve(near, np.ones(7, dtype=np.int64))[6 : 6 + len(address)] > 0 if len(address) else address
    letters = IN_WORD[LOWER[data]]
    inner = np.zeros(len(data), dtype=bool)  # a sign or digit right between two letters breaks a word up
    if len(data) > 2:
        solid = letters & ~((data >= 48) & (data <= 57))
        inner[1:-1] = solid[:-2] & ~solid[1:-1] & solid[2:] & (data[1:-1] > 32) & (data[1:-1] != 39) & (data[1:-1] != 45)
    total = per_row(any_hit, found.rows)
    return np.stack([
        per_row(hits[0], found.rows) / n_words, total / n_words, np.log1p(total),
        np.log1p(per_row(hits[0], found.rows)), per_row(any_hit & near, found.rows) / n_words,
        per_row((data >= 65) & (data <= 90), offsets) / n_bytes,
        per_row((data == 33) | (data == 63), offsets) / n_bytes,
        per_row(~letters & (data > 32), offsets) / n_bytes,
        per_row(inner, offsets) / n_words, np.log1p(found.counts()),
    ], axis=1)


def features(text: Column, lexicon: list[np.ndarray]) -> Column:
    @F.arrow_udf("array<double>")
    def of(texts: pa.Array) -> pa.Array:
        table = [pa.RecordBatch.from_arrays([texts], names=["text"])]
        done = [_features(b.column("text"), lexicon) for b in pieces(iter(table), "text")]
        flat = np.concatenate(done) if done else np.zeros((0, N_FEATURES))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1) * N_FEATURES, pa.int32()), pa.array(flat.ravel()))

    return array_to_vector(of(text))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from ``docs (doc_id, text)`` and ``labels (doc_id, toxic)``.

    At most about ``sample_rows`` labels are used, chosen by a hash of their ids. They are
    chosen before their texts are looked up, so no other text moves.
    """
    marked = labels.select("doc_id", "toxic").where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    share = min(1.0, sample_rows / max(marked.count(), 1))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_000)) / 1_000_000
    sample = marked.withColumn("_draw", draw / share).where("_draw < 1")
    dealt = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(sample), "doc_id").persist()
    rate = dealt.agg(F.avg("toxic")).first()[0] or 0.0
    lexicon = _lexicon(dealt.where("_draw < 0.45"))
    rows = dealt.where("_draw >= 0.45").select(
        "_draw", F.col("toxic").cast("double").alias("label"), features(F.col("text"), lexicon).alias("features")).persist()
    both = lambda df: df.select("label").distinct().count() == 2
    trees = calibration = None
    if both(rows.where("_draw < 0.8")):
        trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, seed=1).fit(rows.where("_draw < 0.8"))
        held = rows.where("_draw >= 0.8")
        if both(held):
            calibration = IsotonicRegression(featuresCol="probability", featureIndex=1, predictionCol="_calibrated").fit(trees.transform(held))
    rows.unpersist()
    dealt.unpersist()
    return ToxicityModel(lexicon, trees, calibration, float(rate))


def score_toxicity(docs: DataFrame, model: ToxicityModel, to: str = "score") -> DataFrame:
    """``docs`` with a column ``to``: the calibrated probability that ``text`` is toxic.

    A small part of the trees' own probability is kept, so that texts which the
    calibration maps to one value still have an order.
    """
    if model.trees is None:
        return docs.withColumn(to, F.lit(model.base_rate))
    of = docs.select(F.struct(*docs.columns).alias("_row"), features(F.coalesce(docs["text"], F.lit("")), model.lexicon).alias("features"))
    scored = model.trees.transform(of)
    raw = vector_to_array("probability")[1]
    if model.calibration is not None:
        scored = model.calibration.transform(scored)
        raw = 0.95 * F.col("_calibrated") + 0.05 * raw
    return scored.select("_row.*", raw.alias(to))
