"""Mixing sources to target weights by iterative proportional fitting.

Tokens are summed by source, language and topic. The table of sums is raked:
each pass scales it to the target shares of one dimension after another, until
all three agree. A document then comes as often as its cell's weight asks for: the
whole part of that number for certain, the rest by a hash of its id, so a rerun
draws the same documents.

Topics come from k-means over all documents' word profiles. Null sources and
languages count as values of their own; null texts have no tokens and are drawn
as often as the others of their cell. A cell without tokens shifts no share, so all
its documents stay, unless the targets leave out its source, language or topic.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.llm.text_batches import pieces, words
from pricebook.session import checkpoint_dir

DIMENSIONS = ("source", "lang", "topic")
PROFILE = 32
TOPICS = 8
ROUNDS = 12
TEMPER = 0.9


def profile(text: Column) -> Column:
    """Number of words, then the share of words in each of 32 hash classes, scaled to unit length."""

    @F.arrow_udf("array<float>")
    def of(texts: pa.Array) -> pa.Array:
        done = []
        for batch in pieces(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]), "text"):
            found = words(batch.column("text"))
            rows = np.repeat(np.arange(batch.num_rows), found.counts())
            classes = (found.hashes() % np.uint64(PROFILE)).astype(np.int64)
            counts = np.bincount(rows * PROFILE + classes, minlength=batch.num_rows * PROFILE).reshape(-1, PROFILE)
            length = np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
            done.append(np.hstack((found.counts()[:, None], counts / length)))
        flat = np.concatenate(done) if done else np.zeros((0, PROFILE + 1))
        ends = pa.array(np.arange(len(flat) + 1) * (PROFILE + 1), pa.int32())
        return pa.ListArray.from_arrays(ends, pa.array(flat.ravel().astype(np.float32)))

    return of(text)


def _shares(dimension: str, targets: dict[str, float] | None, temper: float) -> Column:
    """Target weight of a cell's value: as given, or its tokens to the power ``temper``."""
    if targets is None:
        return F.pow(F.greatest(F.expr(f"sum(tokens) OVER (PARTITION BY {dimension})"), F.lit(1)), F.lit(temper))
    listed = F.create_map(*(F.lit(x) for pair in targets.items() for x in pair)) if targets else F.create_map().cast("map<string,double>")
    return F.coalesce(listed[F.col(dimension).cast("string")].cast("double"), F.lit(0.0))


def rake(cells: DataFrame, targets: dict[str, dict[str, float]], temper: float = TEMPER, rounds: int = ROUNDS) -> DataFrame:
    """``cells (source, lang, topic, tokens)`` with ``wanted`` and ``weight``, whose sums follow the targets of every dimension.

    ``targets`` gives weights by dimension and value; values that a given dimension leaves out get none.
    The other dimensions are evened out first, and then all is scaled to the given ones: held together,
    a source with topics of its own would put a whole topic's weight on a few stray documents.
    """
    given = [d for d in DIMENSIONS if d in targets]
    evened = [d for d in DIMENSIONS if d not in targets]
    passes = [dims for dims in (evened, given) if dims for _ in range(rounds)]
    for d in DIMENSIONS:
        cells = cells.withColumn(f"_{d}", _shares(d, targets.get(d), temper))
    cells = cells.withColumn("weight", F.col("tokens").cast("double")).checkpoint()
    for step, dims in enumerate(passes):
        for d in dims:
            total = F.expr(f"sum(weight) OVER (PARTITION BY {d})")
            cells = cells.withColumn("weight", F.when(total > 0, F.col("weight") * F.col(f"_{d}") / total).otherwise(0.0))
        if step % 4 == 3 or step == len(passes) - 1:
            cells = cells.checkpoint()
    shares = [f"_{d}" for d in DIMENSIONS]
    return cells.withColumn("wanted", F.least(*shares) > 0).drop(*shares)


def mix_sources(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, temper: float = TEMPER, topics: int = TOPICS, whole: float = 0.25, seed: int = 1) -> DataFrame:
    """``doc_id, source, lang, topic, n_tokens, probability, kept, copies`` for ``docs (doc_id, text, source, lang)``.

    Without ``targets``, each dimension's shares are evened out: tokens to the
    power ``temper``. ``copies`` says how often a document comes in the mix, on
    average in proportion to its cell's need. The cells of greatest need that hold
    ``whole`` of the tokens asked for keep all their documents and repeat them as
    needed; with 0, none is repeated and the others are thinned out instead.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select("doc_id", "source", "lang", profile(F.coalesce("text", F.lit(""))).alias("p")).selectExpr(
        "doc_id", "source", "lang", "CAST(p[0] AS BIGINT) AS n_tokens", f"slice(p, 2, {PROFILE}) AS p").checkpoint()
    if rows.isEmpty():
        return rows.selectExpr("doc_id", "source", "lang", "0 AS topic", "n_tokens", "1.0D AS probability", "true AS kept", "1L AS copies")
    # A topic is what sets a text apart from others in its language.
    means = rows.groupBy("lang").agg(F.array(*(F.avg(F.col("p")[i]) for i in range(PROFILE))).alias("mean"))
    apart = rows.join(means.withColumnRenamed("lang", "_lang"), F.col("lang").eqNullSafe(F.col("_lang"))).select(
        "doc_id", "source", "lang", "n_tokens", array_to_vector(F.zip_with("p", "mean", lambda a, b: a - b)).alias("features"))
    # Copies count once, and there are no more topics than different profiles.
    points = apart.select("features").distinct().checkpoint()
    k = min(topics, points.count())
    if k > 1:
        placed = KMeans(k=k, initMode="random", maxIter=6, seed=seed, predictionCol="topic").fit(points).transform(apart)
    else:
        placed = apart.withColumn("topic", F.lit(0))
    placed = placed.drop("features").withColumn("_cell", F.to_json(F.struct(*DIMENSIONS)))
    cells = placed.groupBy("_cell", *DIMENSIONS).agg(F.sum("n_tokens").alias("tokens"))
    weighed = rake(cells, targets or {}, temper).withColumn("need", F.col("weight") / F.greatest("tokens", F.lit(1)))
    level = weighed.where("need > 0").agg(F.expr(f"percentile(need, {1 - whole}, tokens)")).first()[0] or 1.0
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 32)) / float(1 << 32)
    times = F.when(F.col("tokens") == 0, F.col("wanted").cast("double")).otherwise(F.col("need") / level)
    return placed.join(weighed.select("_cell", times.alias("_times")), "_cell").withColumn(
        "copies", F.ceil(F.col("_times") - drawn)).select(
        "doc_id", "source", "lang", "topic", "n_tokens", F.least(F.lit(1.0), "_times").alias("probability"),
        (F.col("copies") > 0).alias("kept"), "copies")
