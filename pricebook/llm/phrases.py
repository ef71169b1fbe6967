"""Fixed phrases: words that follow each other more often than their own frequencies suggest.

Words are runs of characters other than spaces and tabs; ``.,;:!?`` and line ends
cut a text into pieces, and no phrase crosses a cut. Small letters stand for
the capitals A-Z. Every language is counted by itself.

A phrase is only as frequent as its rarest part. So words are counted first, then
pairs of frequent words, then longer phrases whose pairs are all frequent. What is
frequent travels as a bitmap of ``SLOTS`` bits, whatever the size of the corpus: two
phrases that share a slot cost some counting and change no result. Counting happens
in tries (see ``phrase_trie``); their sorted runs meet by prefix.

Words are told apart by a 64-bit hash of language and letters. Null texts are empty, a
null language is ``und``.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebook.llm.phrase_trie import PhraseTrie, Run, merged
from pricebook.llm.text_batches import LOWER, Words, _powers, mix, pieces, text_bytes
from pricebook.session import checkpoint_dir

LONGEST = 4
SLOT_BITS = 26
SHARES = 64
PAGE = 1 << 15  # bits of a bitmap that one row carries

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = True
_SOLID = ~_BREAK
_SOLID[[ord(" "), ord("\t")]] = False


@dataclass
class WordIds:
    """Words of a batch: id, piece of text and text row of each, and their letters."""

    ids: np.ndarray
    piece: np.ndarray
    row: np.ndarray
    letters: Callable[[int], str]


def word_ids(batch: pa.RecordBatch) -> WordIds:
    """The words of ``text`` and ``lang`` columns."""
    data, offsets = text_bytes(batch.column("text"))
    low = LOWER[data]
    solid = np.concatenate(([False], _SOLID[low], [False]))
    starts, ends = np.flatnonzero(solid[1:] & ~solid[:-1]), np.flatnonzero(solid[:-1] & ~solid[1:])
    cuts = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    cuts = cuts[solid[cuts] & solid[cuts + 1]]  # texts that meet without a gap
    starts, ends = np.sort(np.concatenate((starts, cuts))), np.sort(np.concatenate((ends, cuts)))
    row = np.searchsorted(offsets, starts, "right") - 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((low.astype(np.uint64) + np.uint64(1)) * _powers(len(data) + 1)[0][: len(data)], out=sums[1:])
    langs = batch.column("lang").dictionary_encode()
    seeds = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little")
                      for x in langs.dictionary.to_pylist()], dtype=np.uint64)
    ids = mix(Words(starts, ends, offsets, sums).hashes() ^ seeds[langs.indices.to_numpy()[row]]) if len(starts) else np.zeros(0, np.uint64)
    piece = np.cumsum(_BREAK[low])[starts] + row if len(starts) else row
    return WordIds(ids.view(np.int64), piece, row, lambda i: low[starts[i] : ends[i]].tobytes().decode())


def slots(*words: np.ndarray) -> np.ndarray:
    """Place of each word or pair in a bitmap."""
    mixed = np.zeros(len(words[0]), dtype=np.uint64)
    for w in words:
        mixed = mix(mixed * np.uint64(0x9E3779B97F4A7C15) + w.view(np.uint64))
    return (mixed >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _bitmap(frequent: DataFrame) -> np.ndarray:
    """The ``slot`` column as bits; its size does not depend on the table's."""
    page = (F.col("slot") / PAGE).cast("long").alias("page")
    bits = np.zeros((1 << SLOT_BITS) // 8, dtype=np.uint8)
    for row in frequent.groupBy(page).agg(F.bitmap_construct_agg(F.col("slot") % PAGE).alias("bits")).collect():
        bits[row.page * PAGE // 8 : (row.page + 1) * PAGE // 8] = np.frombuffer(row.bits, np.uint8)
    return bits


def _listed(bits: np.ndarray, slot: np.ndarray) -> np.ndarray:
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0


WORDS = "id bigint, lang string, word string, n bigint, slot bigint"


def _count_words(batches: Iterator[pa.RecordBatch], limit: int = 100_000) -> Iterator[pa.RecordBatch]:
    """Each word of a task with its letters, once unless there are very many."""
    counts: dict[int, int] = {}
    letters: dict[int, tuple[str, str]] = {}

    def flushed() -> pa.RecordBatch:
        ids = np.fromiter(counts, np.int64, len(counts))
        columns = [ids, [letters[i][0] for i in counts], [letters[i][1] for i in counts], list(counts.values()), slots(ids)]
        out = pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()))],
            names=["id", "lang", "word", "n", "slot"])
        counts.clear()
        letters.clear()
        return out

    for batch in pieces(batches, "text", 1 << 20):
        found = word_ids(batch)
        langs = batch.column("lang")
        for i, first, n in zip(*(a.tolist() for a in np.unique(found.ids, return_index=True, return_counts=True))):
            if i not in counts:
                counts[i] = 0
                letters[i] = langs[int(found.row[first])].as_py(), found.letters(first)
            counts[i] += n
        if len(counts) > limit:
            yield flushed()
    yield flushed()


RUNS = "prefix int, width int, words binary, counts binary"


def _count_phrases(fan: int, phrases: Callable[[WordIds], list[np.ndarray]]):
    def packed(runs: Iterator[Run]) -> Iterator[pa.RecordBatch]:
        rows = [(prefix, len(words), words.tobytes(), counts.astype(np.int64).tobytes()) for prefix, words, counts in runs]
        for at in range(0, len(rows), 1000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows[at : at + 1000]), (pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
                names=["prefix", "width", "words", "counts"])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie(fan)
        for batch in pieces(batches, "text", 1 << 20):
            for words in phrases(word_ids(batch)):
                yield from packed(trie.add(words))
        yield from packed(trie.rest())
    return of


def _merge_runs(least: int):
    """Frequent phrases of whole prefixes, from their runs in the order of prefix and width."""

    def settled(runs: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        words, counts = merged(runs)
        words, counts = words[:, counts >= least], counts[counts >= least]
        phrase = pa.ListArray.from_arrays(np.arange(len(counts) + 1, dtype=np.int32) * len(words), words.T.ravel())
        return pa.RecordBatch.from_arrays([phrase, pa.array(counts), pa.array(slots(*words))], names=["phrase", "n", "slot"])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, runs = None, []
        for batch in batches:
            for prefix, width, words, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if runs and key != (prefix, width):
                    yield settled(runs)
                    runs = []
                key = prefix, width
                runs.append((np.frombuffer(words, np.int64).reshape(width, -1), np.frombuffer(counts, np.int64)))
        if runs:
            yield settled(runs)
    return of


def frequent_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """All words as ``id, lang, word, n`` and all frequent words and phrases as ``phrase, n``, a phrase being its word ids."""
    spark = docs.sparkSession
    checkpoint_dir(spark)
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    words = texts.mapInArrow(_count_words, WORDS).groupBy("id", "lang", "word", "slot").agg(F.sum("n").alias("n")).checkpoint()
    fan = int((8 * int(spark.conf.get("spark.sql.shuffle.partitions"))) ** 0.5) + 1

    def counted(phrases: Callable[[WordIds], list[np.ndarray]]) -> DataFrame:
        runs = texts.mapInArrow(_count_phrases(fan, phrases), RUNS)
        return runs.repartition("prefix").sortWithinPartitions("prefix", "width").mapInArrow(
            _merge_runs(least), "phrase array<bigint>, n bigint, slot bigint").checkpoint()

    often = words.where(F.col("n") >= least)
    common = _bitmap(often)

    def pairs(found: WordIds) -> list[np.ndarray]:
        known = _listed(common, slots(found.ids))
        at = np.flatnonzero(known[:-1] & known[1:] & (found.piece[:-1] == found.piece[1:]))
        return [np.stack([found.ids[at], found.ids[at + 1]])]

    twos = counted(pairs)
    joined = _bitmap(twos)

    def longer(found: WordIds) -> list[np.ndarray]:
        linked = found.piece[:-1] == found.piece[1:]
        linked[linked] = _listed(joined, slots(found.ids[:-1][linked], found.ids[1:][linked]))
        out, run = [], linked
        for width in range(3, LONGEST + 1):
            run = run[:-1] & linked[width - 2 :]
            at = np.flatnonzero(run)
            out.append(np.stack([found.ids[at + k] for k in range(width)]))
        return out

    every = often.select(F.array("id").alias("phrase"), "n").unionByName(twos.select("phrase", "n")).unionByName(
        counted(longer).select("phrase", "n"))
    return words, every


def _inner(shortest: int) -> Column:
    """All shorter phrases of at least so many words inside ``phrase``."""
    size = F.size("phrase")
    return F.flatten(F.transform(F.sequence(F.lit(shortest), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda at: F.slice("phrase", at, n))))


def collocations(docs: DataFrame, least: int = 30, absorbed: int = 80, top: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``top`` phrases of two to four words.

    ``a`` is how often the phrase occurs, at least ``least`` times, ``l`` and ``r`` how often its parts do where it is
    cut at its weakest point, ``n`` the language's words. ``score`` is ``2000000 * a / (l + r)``
    rounded down. A phrase is left out if a longer one that holds it comes at least ``absorbed`` percent as often.
    """
    words, every = frequent_phrases(docs, least)
    candidates = every.where(F.size("phrase") > 1)
    part = lambda name: every.select(F.col("phrase").alias(name), F.col("n").alias(name[0]))
    cuts = candidates.select("phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("cut")).select(
        "*", F.slice("phrase", 1, F.col("cut")).alias("left"), F.expr("slice(phrase, cut + 1, size(phrase))").alias("right"))
    # Decimals, since the product may pass 64 bits.
    score = F.expr("(CAST(a AS DECIMAL(20, 0)) * 2000000) div (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = cuts.join(part("left"), "left").join(part("right"), "right").groupBy("phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
    around = candidates.where(F.size("phrase") > 2).select(F.explode(_inner(2)).alias("phrase"), "n").groupBy("phrase").agg(
        F.max("n").alias("longer"))
    percent = lambda column, by: F.col(column).cast("decimal(20,0)") * by
    alone = scored.join(around, "phrase", "left").where(
        F.col("longer").isNull() | (percent("longer", 100) < percent("a", absorbed)))

    names = words.where(F.col("n") >= least).select("id", "lang", "word")
    spelt = alone.select("phrase", F.posexplode("phrase").alias("at", "id")).join(names, "id").groupBy("phrase", "lang").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("text"))
    best = (F.desc("score"), F.desc("a"), F.asc("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*best))
    # A language's phrases are first ranked in shares, so that none has to bring them all together.
    in_share = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("text"), F.lit(SHARES))).orderBy(*best))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return alone.join(spelt, "phrase").select("lang", "text", "a", "weakest.l", "weakest.r", "weakest.score").withColumn(
        "nth", in_share).where(F.col("nth") <= top).withColumn("rank", place).where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", "rank", F.col("text").alias("phrase"), "a", "l", "r", "n", "score")
