"""Mining collocations: phrases whose words meet far more often than by chance.

Texts are cut at punctuation and line ends into pieces, and pieces at blanks
into words; everything is counted per language.  Prefix polynomials give every
run of words of a batch a 64-bit fingerprint, and a shuffle adds up how often
each occurs.  That happens in three rounds, for words, pairs and longer runs.  A
run can only be frequent if all its parts are, so each round leaves out runs
with a part that the round before has found to be rare.  What it found is held
in a bit map of bounded size.  A full map lets more runs through, which costs
time, but it never stops a frequent one.

The last pass goes back to the text: each batch keeps, for every fingerprint
that may be frequent, a pointer to one occurrence, compares all others with the
words there, and only then writes the phrase out.  The final counts are those of
phrases, not of fingerprints, so two phrases that share one are told apart.

Null and empty texts hold no words.  A null language counts as ``und``.
Repeated rows count as often as they occur.  An empty table gives no phrases.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.shingles import BYTE_VALUES, Powers, mixed, slices, text_buffers
from tidemark.llm.words import lower_case, runs, spaced
from tidemark.llm.worktables import stored

BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
FOLDED = lower_case(~BREAKS & ~np.isin(np.arange(256), list(b" \t")))
#: Bits of the map per frequent run of words, and the most bits it may have (32 MB).
BITS_EACH, MOST_BITS = 16, 1 << 28
#: What one bitmap row of Spark's aggregation covers.
ROW_BITS = 1 << 15
COUNTS = "lang string, phrase string, size int, n long"


class FrequentRuns:
    """A bit map of fingerprints: those it does not hold are surely rare."""

    def __init__(self, bits: int):
        self.mask, self.cells = bits - 1, np.zeros(bits // 8, np.uint8)

    @classmethod
    def of(cls, prints: DataFrame) -> FrequentRuns:
        """Gather the column ``print`` in rows of bits, at most ``MOST_BITS`` in all."""
        wanted = max(prints.count() * BITS_EACH, ROW_BITS)
        found = cls(min(1 << (wanted - 1).bit_length(), MOST_BITS))
        place = F.col("print").bitwiseAND(found.mask) + 1
        rows = prints.groupBy(F.bitmap_bucket_number(place).alias("row")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        for row in rows.toLocalIterator():
            found.cells[(row.row - 1) * ROW_BITS // 8:row.row * ROW_BITS // 8] = np.frombuffer(row.bits, np.uint8)
        return found

    def may_hold(self, prints: np.ndarray) -> np.ndarray:
        place = prints & np.uint64(self.mask)
        return (self.cells[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class WordRuns:
    """The words of a slice of texts, with a fingerprint of every run of them that stays within a piece."""

    def __init__(self, texts: pa.Array, langs: np.ndarray):
        self.data, offsets = text_buffers(texts)
        self.member = FOLDED[self.data] != 0x20
        self.starts, self.ends = runs(self.member, offsets)
        Powers.reach(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[self.data] * Powers.up[:len(self.data)], out=sums[1:])
        words = mixed((sums[self.ends] - sums[self.starts]) * Powers.down[self.starts])
        self.text = np.searchsorted(offsets, self.starts, "right") - 1
        n = len(words)
        self.prefix = np.zeros(n + 1, np.uint64)
        np.cumsum(mixed(words ^ langs[self.text]) * Powers.up[:n], out=self.prefix[1:])
        piece = np.cumsum(BREAKS[self.data])[self.starts] if n else np.zeros(0, np.int64)
        self.joined = (piece[1:] == piece[:-1]) & (self.text[1:] == self.text[:-1])

    def places(self, size: int) -> np.ndarray:
        """For each word, whether a run of ``size`` words within one piece begins there."""
        n = len(self.starts) - size + 1
        whole = np.ones(max(n, 0), bool)
        for k in range(size - 1):
            whole &= self.joined[k:k + len(whole)]
        return whole

    def prints(self, size: int) -> np.ndarray:
        """The fingerprints of all runs of ``size`` words, also of those that cross pieces."""
        n = max(len(self.starts) - size + 1, 0)
        return mixed((self.prefix[size:size + n] - self.prefix[:n]) * Powers.down[:n] + np.uint64(size))


def lang_values(langs: pa.Array) -> tuple[list[str], np.ndarray]:
    """Each row's language, and a 64-bit value of it."""
    names = ["und" if x is None else x for x in langs.to_pylist()]
    values = {x: int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in set(names)}
    return names, np.array([values[x] for x in names], np.uint64)


def _counted(batches: Iterator[pa.RecordBatch], sizes: range, known: FrequentRuns | None) -> Iterator[pa.RecordBatch]:
    """How often each fingerprint occurs in a slice; all parts one word shorter than the least size must be known."""
    for batch in batches:
        _, langs = lang_values(batch.column("lang"))
        for a, b in slices(batch.column("text")):
            words, found = WordRuns(batch.column("text").slice(a, b - a), langs[a:b]), []
            part = sizes.start - 1
            frequent = known.may_hold(words.prints(part)) if known else None
            for size in sizes:
                whole = words.places(size)
                for k in range(size - part + 1) if known else ():
                    whole &= frequent[k:k + len(whole)]
                found.append(words.prints(size)[whole])
            counts = pc.value_counts(pa.array(np.concatenate(found).view(np.int64)))
            yield pa.RecordBatch.from_arrays([counts.field("values"), counts.field("counts")], names=["print", "n"])


def _written_out(batches: Iterator[pa.RecordBatch], longest: int, known: FrequentRuns) -> Iterator[pa.RecordBatch]:
    """Phrases and their counts in a slice, for runs that may be frequent, and all words per language as size 0."""
    for batch in batches:
        names, langs = lang_values(batch.column("lang"))
        for a, b in slices(batch.column("text")):
            words = WordRuns(batch.column("text").slice(a, b - a), langs[a:b])
            line, begins = spaced(FOLDED[words.data], words.starts, words.ends, words.member)
            pieces = pa.Array.from_buffers(pa.large_binary(), len(words.starts), [None, pa.py_buffer(begins), pa.py_buffer(line)])
            word, line, lang = pieces.dictionary_encode().indices.to_numpy(), line.tobytes(), np.array(names[a:b], object)
            out = {"lang": [], "phrase": [], "size": [], "n": []}
            for name in set(names[a:b]):
                out["lang"].append(name), out["phrase"].append(None), out["size"].append(0)
                out["n"].append(int((lang[words.text] == name).sum()))
            for size in range(1, longest + 1):
                prints = words.prints(size)
                at = np.flatnonzero(words.places(size) & known.may_hold(prints))
                while len(at):
                    _, pointer, group = np.unique(prints[at], return_index=True, return_inverse=True)
                    pointed = at[pointer]
                    same = langs[a + words.text[at]] == langs[a + words.text[pointed[group]]]
                    for k in range(size):
                        same &= word[at + k] == word[pointed[group] + k]
                    out["lang"] += lang[words.text[pointed]].tolist()
                    out["phrase"] += [line[x:y - 1].decode() for x, y in zip(begins[pointed].tolist(), begins[pointed + size].tolist())]
                    out["size"] += [size] * len(pointed)
                    out["n"] += np.bincount(group[same], minlength=len(pointed)).tolist()
                    at = at[~same]  # other phrases with the same fingerprint
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
                {"lang": pa.string(), "phrase": pa.string(), "size": pa.int32(), "n": pa.int64()}))


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur ``least`` times in a language, and the words of each language.

    The first table has ``lang``, ``phrase``, ``size`` and ``n``, the second ``lang`` and ``n``.
    """
    texts, known, found = docs.select("lang", "text"), None, []
    for sizes in (range(1, 2), range(2, 3), range(3, longest + 1)):
        if sizes:
            counted = texts.mapInArrow(lambda batches, sizes=sizes, known=known: _counted(batches, sizes, known), "print long, n long")
            found.append(stored(counted.groupBy("print").agg(F.sum("n").alias("n")).filter(F.col("n") >= least).select("print"), "fingerprints"))
            known = FrequentRuns.of(found[-1])
    for more in found[1:]:
        found[0] = found[0].unionByName(more)
    known = FrequentRuns.of(found[0])
    counts = texts.mapInArrow(lambda batches: _written_out(batches, longest, known), COUNTS)
    counts = counts.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
    counts = stored(counts.filter((F.col("n") >= least) | (F.col("size") == 0)), "phrases")
    return counts.filter("size > 0"), counts.filter("size = 0").select("lang", "n")


def _exact(n: Column) -> Column:
    return n.cast("decimal(19,0)")


def _part(start: Column, size: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, size), " ")


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, share: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` collocations per language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A phrase that occurs ``a`` times scores 1000 * a * n / (l * r), rounded
    down, where ``n`` counts all words of the language, and ``l`` and ``r`` the
    two parts at the cut with the lowest score.  A phrase goes if a longer one
    that contains it occurs at least ``share`` per cent as often.
    """
    counts, words = frequent_phrases(docs, longest, least)
    candidates = counts.filter("size > 1").withColumnRenamed("n", "a")
    cuts = candidates.join(words, "lang").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("first", _part(F.lit(1), F.col("k"))).withColumn("rest", _part(F.col("k") + 1, F.col("size") - F.col("k")))
    firsts = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rests = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    cuts = cuts.join(firsts, ["lang", "first"]).join(rests, ["lang", "rest"]).select(
        "*", _exact(F.col("a") * 1000).alias("above"), _exact(F.col("n")).alias("words"), _exact(F.col("l")).alias("left"), _exact(F.col("r")).alias("right"))
    scored = cuts.groupBy("lang", "phrase", "size", "a", "n").agg(
        F.min(F.struct(F.expr("(above * words) div (left * right)").alias("score"), "k", "l", "r")).alias("cut"))
    inner = candidates.withColumn("length", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).filter("length > 1")
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    inner = inner.groupBy("lang", _part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = scored.join(inner, ["lang", "phrase"], "left").filter(F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
