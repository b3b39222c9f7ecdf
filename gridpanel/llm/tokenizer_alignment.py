"""Alignment of two tokenizers over the same texts.

Both tokenizers cut a text into tokens.  Where their cuts meet, a group ends;
inside a group, every pair of tokens that share a byte is linked.  How many
documents link an id pair says how well one vocabulary translates into the
other: the most frequent partner of an id is its best match.

Cuts come from the bytes of the tokens, as offsets are too coarse where several
tokens share one character, or where white space was trimmed.
Neither tokenizer merges across a word's start, which is why a word's alignment
is made once and remembered.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.llm.common import map_texts, read_table, stored

#: Words with the white space before them; a single line break before a word stands alone.
UNITS = re.compile(r"(?<!\s)\n(?=\S)|\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
#: Units of printable ASCII and Latin letters, and the parts across which the byte-level tokenizer never merges.
PLAIN = re.compile(r" ?[!-~À-ÖØ-öø-ɏ]+")
PARTS = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[A-Za-zÀ-ÖØ-öø-ɏ]+| ?[0-9]+| ?[^ 0-9A-Za-zÀ-ÖØ-öø-ɏ]+")
SPACE = "▁"
ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "pairs binary, times binary")


class UnitAligner:
    """Aligns texts by their units; ``limit`` bounds the units that are remembered.

    An alignment is ``(n_a, n_b, n_groups, groups, pairs)``: counts, the groups
    written as ``a1,a2|b1`` and joined by semicolons, and the linked id pairs as
    packed 64-bit numbers ``a * size_b + b``.  It is None where the tokens do not
    spell the unit.
    """

    def __init__(self, a_path: str, b_path: str, limit: int = 700_000):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.a = Tokenizer.from_file(a_path)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=b_path)
        self.size_b = self.b.get_piece_size()
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(self.size_b)))]
        shown = {ord(letter) for letter in ByteLevel.alphabet()}
        #: The byte of every letter in which the first vocabulary is written.
        byte_of = {chr(c): c for c in shown if c < 256}
        byte_of |= dict(zip(map(chr, sorted(c for c in shown if c > 255)), sorted(set(range(256)) - shown)))
        self.a_bytes = {i: bytes(map(byte_of.__getitem__, token)) for token, i in self.a.get_vocab().items()
                        if byte_of.keys() >= set(token)}
        self.letters = {byte: letter for letter, byte in byte_of.items()}
        self.merge = self.a.model.tokenize
        self.known, self.limit = {}, limit

    def a_ids(self, unit: str) -> list[int]:
        """Plain units only need the merges, on the byte-level form in which the vocabulary is written."""
        if not PLAIN.fullmatch(unit):
            return self.a.encode(unit, add_special_tokens=False).ids
        return [token.id for part in PARTS.findall(unit)
                for token in self.merge(part.replace(" ", self.letters[32]) if part.isascii() else
                                        part.encode().decode("latin-1").translate(self.letters))]

    def b_ids(self, units: list[str]):
        """The ids of each unit.  A line break before it takes the space that this tokenizer adds."""
        return (ids[2:] for ids in self.b.encode(["\n" + u for u in units], out_type=int, num_threads=1))

    @staticmethod
    def byte_ends(ids: list[int], spelling, unit: str) -> list[int]:
        """The byte position after each token; none if the tokens do not spell the unit."""
        spelt = [spelling[i] for i in ids]
        return list(accumulate(map(len, spelt))) if b"".join(spelt) == unit.encode() else []

    def align_unit(self, unit: str, b_ids: list[int]):
        a_ids = self.a_ids(unit)
        a_ends, b_ends = self.byte_ends(a_ids, self.a_bytes, unit), self.byte_ends(b_ids, self.b_bytes, unit)
        if not a_ends or not b_ends:
            return None
        size, groups, pairs = self.size_b, 0, array("q")
        i = j = 0
        text = str(a_ids[0])
        b_side = str(b_ids[0])
        while True:
            pairs.append(a_ids[i] * size + b_ids[j])
            a_end, b_end = a_ends[i], b_ends[j]
            if a_end < b_end:
                i += 1
                text += f",{a_ids[i]}"
            elif b_end < a_end:
                j += 1
                b_side += f",{b_ids[j]}"
            else:
                i, j, groups = i + 1, j + 1, groups + 1
                text += f"|{b_side}"
                if i == len(a_ids):
                    return i, j, groups, text, pairs.tobytes()
                text += f";{a_ids[i]}"
                b_side = str(b_ids[j])

    def align(self, text: str | None):
        """The alignment of a space and ``text``; None if there is no text, or if tokens do not spell it."""
        if not text:
            return None
        known, units = self.known, UNITS.findall(" " + text)
        if len(known) > self.limit:
            known.clear()
        new = [u for u in set(units) if u not in known]
        for start in range(0, len(new), 1000):
            some = new[start:start + 1000]
            known.update(zip(some, map(self.align_unit, some, self.b_ids(some))))
        parts = [known[u] for u in units]
        for unit in new:
            if len(unit) > 80:  # seldom seen again, and too long to keep
                del known[unit]
        if None in parts:
            return None
        n_a, n_b, n_groups, groups, pairs = zip(*parts)
        return sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), b"".join(pairs)


@lru_cache(maxsize=1)
def worker_aligner(a_path: str, b_path: str) -> UnitAligner:
    """One aligner for all tasks of a Python worker."""
    return UnitAligner(a_path, b_path)


def aligned_documents(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Counts, the digest of the groups, and the distinct linked pairs of every text with their ``times``."""

    def make():
        aligner = worker_aligner(a_path, b_path)

        def work(doc_id, text):
            found = aligner.align(text)
            if found is None:
                return ((doc_id, 0, 0, 0, 0, "", b"", b""),)
            n_a, n_b, n_groups, groups, links = found
            pairs, times = np.unique(np.frombuffer(links, "<i8"), return_counts=True)
            return ((doc_id, n_a, n_b, n_groups, len(links) // 8, hashlib.sha256(groups.encode()).hexdigest(),
                     pairs.tobytes(), times.astype("<i4").tobytes()),)

        return work

    return map_texts(docs, ALIGNED, make)


def pair_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """``pair``, the number ``n`` of documents that link it, and whether that is the ``best`` count of its first id."""

    def count(batches):
        for batch in batches:
            pairs, n = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i8"), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    counts = aligned.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = counts.withColumn("a", F.expr(f"pair div {size_b}"))
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    return counts.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def tokenizer_alignment(docs: DataFrame, a_path: str, b_path: str, common_share: float = 2e-6) -> DataFrame:
    """How two tokenizers' tokens meet in every text.

    ``a_path`` is a byte-level tokenizer file, ``b_path`` a SentencePiece model
    that puts a space before the text.  One row per row of ``docs``: token,
    group and link counts, ``n_best`` links to the partner that most documents
    give the first id, ``count_sum`` over the links' document counts, and the
    digest of the groups.  Null and empty texts, and texts that the tokens do
    not spell, have zeros and an empty digest.  Ties for the best partner all
    count.  Repeated rows are documents of their own.

    Pairs with more than ``common_share`` of all document links are sent to
    every task (there are at most ``1 / common_share``); the others are joined.
    """
    spark = docs.sparkSession
    size_b = worker_aligner(a_path, b_path).size_b
    aligned = stored(aligned_documents(docs, a_path, b_path).withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = stored(pair_counts(aligned, size_b), "pair-counts")
    total = counts.agg(F.sum("n")).head()[0] or 0
    common = counts.where(F.col("n") > common_share * total).orderBy("pair").toArrow()
    keys, n, best = (common.column(c).to_numpy() for c in ("pair", "n", "best"))

    def look_up(batches):
        for batch in batches:
            rows = []
            for row, pairs, times in zip(*(batch.column(k).to_pylist() for k in range(3))):
                pairs, times = np.frombuffer(pairs, "<i8"), np.frombuffer(times, "<i4").astype(np.int64)
                at = np.minimum(np.searchsorted(keys, pairs), max(len(keys) - 1, 0))
                hit = keys[at] == pairs if len(keys) else np.zeros(len(pairs), bool)
                at, seen = at[hit], times[hit]
                rows.append((row, int(seen[best[at]].sum()), int((seen * n[at]).sum()), pairs[~hit], times[~hit]))
            columns = list(zip(*rows)) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.list_(pa.int64())] * 2)],
                ["row", "n_best", "count_sum", "pairs", "times"])

    looked_up = stored(aligned.select("row", "pairs", "times").mapInArrow(
        look_up, "row long, n_best long, count_sum long, pairs array<long>, times array<long>"), "pair-sums")
    rare = (looked_up.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
            .join(counts.where(F.col("n") <= common_share * total), "pair")
            .select("row", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"),
                    (F.col("times") * F.col("n")).alias("count_sum")))
    sums = looked_up.select("row", "n_best", "count_sum").unionByName(rare).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.join(sums, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                            "groups_sha256")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` under a byte-level and a SentencePiece tokenizer of the folder ``TOKENIZER_DIR``."""
    files = os.environ["TOKENIZER_DIR"]
    return tokenizer_alignment(read_table(spark, folder, "documents"), os.path.join(files, "byte_bpe_50k.json"),
                               os.path.join(files, "piece_bpe_32k.model"))
