"""Phrases that occur far more often than their parts lead one to expect.

Every task counts the phrases of its rows in a trie (:mod:`shoplens.llm.phrase_trie`)
and lets go of sorted runs, which compress to a few bytes a phrase. Runs meet by the
prefix of their phrases, so each partition merges its own share of the phrase space.
Only phrases at or above the minimum count go on from there: they are cut in two,
scored, and dropped where a longer phrase says the same.

A null text has no words, and a null language counts as ``und``. Repeated rows count
each time. An empty table gives an empty result, and columns beside ``lang`` and
``text`` are not read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.batches import slices
from shoplens.llm.phrase_trie import PLAIN, PhraseTrie, stretches
from shoplens.llm.storage import stored

HELD_PHRASES = 3_000_000  # in the tries of a task
HELD_WORD_BYTES = 1 << 26
ZSTD = pa.Codec("zstd")
#: Part of a sorted run: the counts of its ``phrases`` and these as lines, compressed from ``bytes``.
RUN = "bucket long, lang string, phrases long, bytes long, packed binary"
RUN_COLUMNS = ["bucket", "lang", "phrases", "bytes", "packed"]
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse


def _count_phrases(batches: Iterator[pa.RecordBatch], buckets: int, held: int) -> Iterator[pa.RecordBatch]:
    """Sorted runs, cut by bucket and packed. The empty phrase stands for all words of a language."""
    tries: dict[str, PhraseTrie] = {}

    def packed(lang: str, run: Iterable[tuple[int, pa.Array, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        rows = []
        for bucket, phrases, counts in run:
            lines = pc.binary_join(pa.ListArray.from_arrays([0, len(phrases)], phrases), b"\n")[0].as_py() + b"\n"
            data = ZSTD.compress(counts.tobytes() + lines, asbytes=True)
            rows.append((bucket, lang, len(phrases), 8 * len(phrases) + len(lines), data))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], RUN_COLUMNS)

    def let_go(lang: str, keep: int = 0) -> Iterator[pa.RecordBatch]:
        yield from packed(lang, tries[lang].spill(buckets, keep))

    for batch in slices(batches):
        for lang in batch.column("lang").unique().to_pylist():
            trie = tries.setdefault(lang, PhraseTrie())
            rows = batch.filter(pc.equal(batch.column("lang"), lang)).column("text").cast(pa.binary())
            for text in stretches(b"\n".join(rows.to_pylist()).lower().translate(PLAIN)):
                trie.add(text)
                if trie.word_bytes > HELD_WORD_BYTES:
                    yield from let_go(lang)
                while sum(each.size for each in tries.values()) > held:
                    largest = max(tries, key=lambda each: tries[each].size)
                    yield from let_go(largest, keep=tries[largest].size // 4)
    for lang, trie in tries.items():
        yield from let_go(lang)
        yield from packed(lang, [(0, pa.array([b""]), np.array([trie.words]))])


@lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _hashes(lines: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """32 bits for each line, the same for equal lines: the top of a polynomial of its bytes modulo 2 ** 64."""
    size = 1 << len(lines).bit_length()
    sums = np.add.reduceat(lines * _powers(BASE, size)[: len(lines)], starts)
    return (sums * _powers(pow(BASE, -1, 1 << 64), size)[starts] >> np.uint64(32)).astype(np.uint32)


def _merge(batches: Iterator[pa.RecordBatch], minimum: int) -> Iterator[pa.RecordBatch]:
    """Add up the runs of each bucket and language.

    First come counts by a hash of the phrase. Only phrases whose hash occurs ``minimum`` times are
    unpacked and counted on their own, so that a bucket stays small in memory.
    """

    def unpacked(data: bytes, phrases: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts, lines and the starts of lines."""
        raw = np.frombuffer(ZSTD.decompress(data, size), np.uint8)
        lines = raw[8 * phrases :]
        return raw[: 8 * phrases].view(np.int64), lines, np.append(0, np.flatnonzero(lines == 10) + 1)

    rows = (row for batch in slices(batches, "packed") for row in zip(*(column.to_pylist() for column in batch.columns)))
    for (_, lang), parts in groupby(rows, key=lambda row: row[:2]):
        parts, hashes, weights = [part[2:] for part in parts], [], []
        for phrases, size, data in parts:
            counts, lines, starts = unpacked(data, phrases, size)
            hashes.append(_hashes(lines, starts[:-1]))
            weights.append(counts)
        spare = max(30 - sum(map(len, hashes)).bit_length(), 0)  # leaves four cells or more for each phrase
        totals = np.bincount(np.concatenate(hashes) >> spare, weights=np.concatenate(weights))
        found = []
        for (phrases, size, data), found_by in zip(parts, hashes):
            often = totals[found_by >> spare] >= minimum
            if often.any():
                counts, lines, starts = unpacked(data, phrases, size)
                text = pa.Array.from_buffers(pa.large_binary(), phrases, [None, pa.py_buffer(starts), pa.py_buffer(lines)])
                found.append(pa.table({"phrase": text.filter(pa.array(often)), "count": counts[often]}))
        if found:
            merged = pa.concat_tables(found).group_by("phrase", use_threads=False).aggregate([("count", "sum")])
            merged = merged.filter(pc.greater_equal(merged["count_sum"], minimum)).combine_chunks()
            phrase = pc.binary_slice(merged["phrase"].combine_chunks(), 0, -1).cast(pa.string())
            langs = pa.array([lang] * len(merged), pa.string())
            yield pa.RecordBatch.from_arrays([langs, phrase, merged["count_sum"].combine_chunks()], ["lang", "phrase", "count"])


def phrase_counts(docs: DataFrame, minimum: int, *, held: int = HELD_PHRASES) -> DataFrame:
    """``lang, phrase, count`` of the phrases of one to four words that occur ``minimum`` times.

    The empty phrase counts all words. A task holds up to ``held`` phrases before it lets some go. Merging
    holds the packed runs of one bucket, of which each shuffle partition has two.
    """
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    runs = rows.mapInArrow(partial(_count_phrases, buckets=buckets, held=held), RUN)
    ordered = runs.repartition("bucket").sortWithinPartitions("bucket", "lang")
    return ordered.mapInArrow(partial(_merge, minimum=minimum), "lang string, phrase string, count long")


def _joined(words: str, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def _scored(frequent: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of each phrase of two words or more, by its lowest-scoring cut."""
    words = F.split("phrase", " ").alias("words")
    phrases = frequent.select("lang", "phrase", F.col("count").alias("a"), words).where("size(words) > 1")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    halves = cuts.select(
        *("lang", "phrase", "a", "k"),
        _joined("words", F.lit(1), F.col("k")).alias("first"),
        _joined("words", F.col("k") + 1, F.size("words")).alias("rest"),
    )
    for half, count in (("first", "l"), ("rest", "r")):
        counts = frequent.select("lang", F.col("phrase").alias(half), F.col("count").alias(count))
        halves = halves.join(counts, ["lang", half])
    # Decimals, because the product may pass 64 bits; div rounds down.
    score = F.expr("cast(a AS decimal(20)) * 2000000 div (cast(l AS decimal(20)) + cast(r AS decimal(20)))")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return halves.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _within_longer(phrases: DataFrame) -> DataFrame:
    """``lang, phrase, longer``: the phrases inside longer ones and the highest count of such a longer one."""
    longer = phrases.select("lang", "a", F.split("phrase", " ").alias("words")).where("size(words) > 2")
    lengths = longer.withColumn("length", F.explode(F.sequence(F.lit(2), F.size("words") - 1)))
    places = lengths.withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)))
    inside = places.select("lang", "a", _joined("words", F.col("start"), F.col("length")).alias("phrase"))
    return inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))


def collocations(docs: DataFrame, *, minimum: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of two to four words of each language.

    Words are separated by spaces and tabs, and no phrase reaches over a line break or a mark of ``.,;:!?``.
    ``n`` counts the words of the language, ``a`` the phrase, which must occur ``minimum`` times, ``l`` and
    ``r`` the two parts that explain it best. The score is 2,000,000 * a / (l + r), rounded down. A phrase
    goes if a longer one around it has at least ``covered`` percent of its occurrences.
    """
    frequent = stored(phrase_counts(docs, minimum), "phrase_counts")
    phrases = _scored(frequent.where("phrase != ''"))
    kept = phrases.join(_within_longer(phrases.select("lang", "phrase", "a")), ["lang", "phrase"], "left").where(
        F.expr(f"longer IS NULL OR cast(longer AS decimal(20)) * 100 < cast(a AS decimal(20)) * {covered}")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    words = frequent.where("phrase = ''").select("lang", F.col("count").alias("n"))
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
