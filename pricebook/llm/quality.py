"""Robust multivariate outliers among texts, by language and source.

Each text becomes a short vector of transformed statistics. For every language
and source, the mean and covariance of the most central three quarters are found
(minimum covariance determinant): from several starts, steps that keep the
nearest texts and estimate anew are repeated until no determinant falls, and the
start with the smallest one counts. Texts far from these estimates by Mahalanobis
distance are rejected. Everything is DataFrame expressions and aggregates.

Null texts have no words. A null language or source is a group of its own. The
estimates of a small group lean on those of the whole table, as if it had a few
more texts that are like all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.session import checkpoint_dir

#: Rejects marked-up, run-together and capitalised texts, and hardly more clean ones than a far higher cutoff.
CUTOFF = 50.0
CORE_SHARE = 0.75
#: Makes the core's covariance that of all rows, for five normal dimensions.
CORE_SCALE = 1.48
#: Texts like all others that each group is taken to have besides its own.
PRIOR_ROWS = 10
#: A determinant has settled once its logarithm falls by less than this.
SETTLED = 0.05
MOST_STEPS = 10
#: Estimates go to every task up to this many groups; beyond, rows and estimates are joined by group.
SENT_GROUPS = 20_000
SPACES = " \t\n\x0b\f\r"
#: Variance that each statistic has by chance in a text of this length: no group's spread counts as less.
#: A repeat is at least six words at once, which makes its share vary six times as much.
NOISE = {"f0": "0.25D / greatest(word_chars, 1)", "f1": "1.5D / greatest(n_words, 1)", "f2": "0.25D / greatest(n_words, 1)",
         "f3": "0.25D / greatest(word_chars, 1)", "f4": "0.25D / greatest(word_chars, 1)"}
NAMES = tuple(NOISE)
LENGTHS = ("n_words", "word_chars")
STARTS = ("middle", "low", "wide")
CENTRE = [f"m_{a}" for a in NAMES]
FACTORS = [f"w_{i}_{j}" for i in range(len(NAMES)) for j in range(i + 1)]
SPREADS = [f"c_{a}_{b}" for i, a in enumerate(NAMES) for b in NAMES[: i + 1]]
LEAST = [f"e_{a}" for a in NAMES]


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with counts of words, characters in words, symbols, repeated lines and repeated words."""
    text = F.coalesce("text", F.lit(""))
    solid = F.length(F.translate(text, SPACES, ""))
    listed = docs.withColumn("_words", F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    # Windows of three words as hashes; only texts in which one comes twice are looked at further.
    windows = listed.withColumn("_windows", F.expr(
        "CASE WHEN size(_words) < 3 THEN array() ELSE "
        "transform(sequence(0, size(_words) - 3), i -> xxhash64(_words[i], _words[i + 1], _words[i + 2])) END"))
    ordered = windows.withColumn("_ordered", F.expr(
        "CASE WHEN size(array_distinct(_windows)) = size(_windows) THEN array() ELSE "
        "array_sort(transform(_windows, (h, i) -> struct(h AS h, i AS i))) END"))
    repeated = ordered.withColumn("_at", F.expr(
        "sort_array(transform(filter(_ordered, (x, k) -> (k > 0 AND _ordered[greatest(k - 1, 0)].h = x.h) OR "
        "(k < size(_ordered) - 1 AND _ordered[least(k + 1, size(_ordered) - 1)].h = x.h)), x -> x.i))"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    return (repeated.withColumn("_lines", lines)
            .withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("word_chars", solid.cast("long"))
            .withColumn("n_symbols", (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"))
            .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
            .withColumn("n_repeat_words", F.expr(
                "aggregate(transform(_at, (p, k) -> CASE WHEN k = size(_at) - 1 THEN 3L ELSE "
                "CAST(least(3, _at[least(k + 1, size(_at) - 1)] - p) AS BIGINT) END), 0L, (a, b) -> a + b)"))
            .withColumn("_capitals", F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "")))
            .withColumn("_marks", F.length(text) - F.length(F.translate(text, "!?.,;:", "")))
            .drop("_words", "_windows", "_ordered", "_at", "_lines"))


def _vector() -> list[Column]:
    """Shares by the arcsine of their root, which evens out their spread; word length by its logarithm."""
    share = lambda part, whole: F.asin(F.sqrt(F.least(F.lit(1.0), F.col(part) / F.greatest(F.col(whole), F.lit(1)))))
    return [c.alias(n) for n, c in zip(NAMES, (
        share("n_symbols", "word_chars"), share("n_repeat_words", "n_words"),
        F.log((F.col("word_chars") + 1) / (F.col("n_words") + 1)), share("_capitals", "word_chars"), share("_marks", "word_chars")))]


def _estimated(rows: DataFrame) -> DataFrame:
    """Size, centre ``m_*``, covariance ``c_*`` and least variance ``e_*`` of each group and start."""
    return rows.groupBy("_group", "_start").agg(
        F.count("*").alias("n"), *(F.avg(a).alias(f"m_{a}") for a in NAMES),
        *(F.avg(F.expr(e)).alias(f"e_{a}") for a, e in NOISE.items()),
        *((CORE_SCALE * F.covar_pop(a, b)).alias(f"c_{a}_{b}") for i, a in enumerate(NAMES) for b in NAMES[: i + 1]))


def _whitened(table: DataFrame) -> DataFrame:
    """``table`` with whitening factors ``w_*``, the inverse of the covariance's Cholesky factor, and its ``log_det``."""
    for i, a in enumerate(NAMES):
        row = {}
        for j, b in enumerate(NAMES[:i]):
            rest = F.col(f"c_{a}_{b}") - sum((row[k] * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            table = table.withColumn(f"l_{i}_{j}", rest * F.col(f"w_{j}_{j}"))
            row[j] = F.col(f"l_{i}_{j}")
        left = F.col(f"c_{a}_{a}") - sum((v * v for v in row.values()), F.lit(0.0))
        table = table.withColumn(f"w_{i}_{i}", 1 / F.sqrt(F.greatest(left, f"e_{a}")))
        table = table.withColumns({
            f"w_{i}_{j}": -F.col(f"w_{i}_{i}") * sum((row[k] * F.col(f"w_{k}_{j}") for k in range(j, i)), F.lit(0.0))
            for j in range(i)})
    log_det = -2 * sum((F.log(f"w_{i}_{i}") for i in range(len(NAMES))), F.lit(0.0))
    return table.withColumn("log_det", log_det).drop(*(f"l_{i}_{j}" for i in range(len(NAMES)) for j in range(i)))


def _starts(core: DataFrame) -> DataFrame:
    """Three first estimates of each group: around its medians, around its lower quartiles, and twice as wide."""
    quartiles = core.groupBy("_group").agg(
        *(F.percentile_approx(a, [0.25, 0.5, 0.75], 1000).alias(f"q_{a}") for a in NAMES),
        *(F.avg(F.expr(e)).alias(f"e_{a}") for a, e in NOISE.items()))
    # Half of a normal distribution lies within 1.35 standard deviations around its middle.
    width = {a: F.greatest((F.col(f"q_{a}")[2] - F.col(f"q_{a}")[0]) / 1.35, F.sqrt(f"e_{a}")) for a in NAMES}
    scale = F.when(F.col("_start") == "wide", 2.0).otherwise(1.0)
    return quartiles.withColumn("_start", F.explode(F.array(*map(F.lit, STARTS)))).select(
        "_group", "_start", *(F.when(F.col("_start") == "low", F.col(f"q_{a}")[0]).otherwise(F.col(f"q_{a}")[1]).alias(f"m_{a}") for a in NAMES),
        *((1 / (width[NAMES[int(w[2])]] * scale) if w[2] == w[4] else F.lit(0.0)).alias(w) for w in FACTORS),
        F.lit(float("inf")).alias("log_det")).checkpoint()


def _distance() -> Column:
    """Squared Mahalanobis distance from the estimates beside a row."""
    return sum((sum((F.col(f"w_{i}_{j}") * (F.col(b) - F.col(f"m_{b}")) for j, b in enumerate(NAMES[: i + 1])), F.lit(0.0)) ** 2
                for i in range(len(NAMES))), F.lit(0.0))


def _beside(rows: DataFrame, estimates: DataFrame, few: bool, how: str = "inner") -> DataFrame:
    """``rows`` with the estimates of their group, which go to the rows where groups are ``few``."""
    return rows.join(F.broadcast(estimates) if few else estimates, [c for c in ("_group", "_start") if c in rows.columns], how)


def _smallest(core: DataFrame, few: bool) -> DataFrame:
    """The estimates of each group with the smallest determinant that the starts lead to."""
    best = _starts(core)
    for _ in range(MOST_STEPS):
        far = _beside(core, best.select("_group", "_start", *CENTRE, *FACTORS), few).select(
            "_group", "_start", *LENGTHS, *NAMES, _distance().alias("d"))
        limits = far.groupBy("_group", "_start").agg(F.percentile_approx("d", CORE_SHARE, 1000).alias("limit"))
        near = _beside(far, limits, few).where("d <= limit")
        before = best.select("_group", "_start", F.col("log_det").alias("_before"))
        best = _whitened(_estimated(near)).join(before, ["_group", "_start"]).checkpoint()
        if best.where(F.col("log_det") < F.col("_before") - SETTLED).isEmpty():
            break
    kept = ["n", *CENTRE, *SPREADS, *LEAST]
    return best.groupBy("_group").agg(F.min_by(F.struct(*kept), F.struct("log_det", "_start")).alias("e")).select("_group", "e.*")


def reject_outliers(docs: DataFrame, judged: Column | None = None, cutoff: float = CUTOFF) -> DataFrame:
    """Statistics of ``docs (doc_id, text, lang, source)`` with ``distance`` and ``outlier``.

    ``judged`` says which rows shape the estimates (default: those with a word);
    every row gets a distance.
    """
    checkpoint_dir(docs.sparkSession)
    judged = F.col("n_words") > 0 if judged is None else judged
    kept = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base = with_statistics(docs.select("doc_id", "text", "lang", "source"))
    group = F.to_json(F.struct("lang", "source")).alias("_group")
    vectors = base.select(*kept, group, judged.alias("_judged"), *_vector()).checkpoint()

    few = vectors.select("_group").distinct().count() <= SENT_GROUPS
    core = vectors.where("_judged").select("_group", *LENGTHS, *NAMES)
    # Once more under a group of all rows, which no task gathers: only sums leave the tasks.
    found = _smallest(core.withColumn("_group", F.explode(F.array("_group", F.lit("*")))), few).checkpoint()
    whole = found.where("_group = '*'").select(*(F.col(c).alias(f"_{c}") for c in CENTRE + SPREADS + LEAST))
    groups = vectors.select("_group").distinct().join(found, "_group", "left").join(whole, F.lit(True), "left")  # one row joined to each group
    own = F.coalesce("n", F.lit(0)) / (F.coalesce("n", F.lit(0)) + CORE_SHARE * PRIOR_ROWS)
    mixed = groups.select("_group", *((own * F.coalesce(c, F.lit(0.0)) + (1 - own) * F.col(f"_{c}")).alias(c) for c in CENTRE + SPREADS + LEAST))
    chosen = _whitened(mixed).select("_group", *CENTRE, *FACTORS).checkpoint()
    measured = _beside(vectors, chosen, few, "left").withColumn("d", _distance())
    return measured.select(*kept, F.sqrt("d").alias("distance"), F.coalesce(F.col("d") > cutoff, F.lit(False)).alias("outlier"))
