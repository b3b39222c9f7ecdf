"""Removal of passages that repeat across documents, by content-defined chunks of lines.

A hash rolls over the hashes of the last lines, as many as hold ten words.
Where it is the smallest within the next few words, a chunk begins.  These
places depend on the lines alone, so a passage gets the same chunks wherever
it stands.  Chunks that occur more than once in the corpus are compared byte
by byte with their first occurrence, extended line by line to both sides as
far as the texts agree, and then removed everywhere else.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.llm.common import map_texts, read_table, stored, to_batch

BASE, MASK = 0x9E3779B97F4A7C15, 0xFFFFFFFFFFFFFFFF


@dataclass(frozen=True)
class ChunkRules:
    """A chunk is a run of whole lines with ``chunk_words`` words or more.  Of all chunks that begin within
    ``spacing`` words of a line, the one with the smallest hash is taken.  So every repeated passage of
    ``chunk_words + spacing - 1`` words or more, in whole lines, has a chunk in common with its first occurrence."""

    chunk_words: int = 10
    spacing: int = 11


def rolling_hashes(lines: list[str], sizes: list[int], least: int) -> list[tuple[int, int, int]]:
    """``(start, end, hash)`` for each line with words: the shortest run from it with ``least`` words or more."""
    hashes = [xxhash.xxh3_64_intdigest(line.encode("utf-8", "surrogatepass")) for line in lines]
    runs, end, words, rolled, power = [], 0, 0, 0, 1  # power: BASE to the number of lines in the run
    back = pow(BASE, -1, 1 << 64)
    for start, size in enumerate(sizes):
        while words < least and end < len(lines):
            rolled, power = (rolled * BASE + hashes[end]) & MASK, power * BASE & MASK
            words, end = words + sizes[end], end + 1
        if words < least:
            break
        if size:
            runs.append((start, end, rolled))
        power = power * back & MASK
        rolled, words = (rolled - hashes[start] * power) & MASK, words - size
    return runs


def line_chunks(lines: list[str], rules: ChunkRules) -> list[tuple[int, int]]:
    """``(start, end)`` of every chunk, in order; offsets count lines, end exclusive.  Chunks may overlap."""
    sizes = [len(line.split()) for line in lines]
    runs = rolling_hashes(lines, sizes, rules.chunk_words)
    taken = {}
    for first, (start, _, _) in enumerate(runs):
        best, words, at = runs[first], sizes[start], first + 1
        while words < rules.spacing and at < len(runs):
            if runs[at][2] < best[2]:
                best = runs[at]
            words, at = words + sizes[runs[at][0]], at + 1
        taken[best[0]] = best[1]
    return sorted(taken.items())


def surroundings(lines: list[str], start: int, end: int, rules: ChunkRules) -> tuple[int, int]:
    """The stretch around a chunk in which a passage can go on without having another chunk of its own."""
    first, words = start, 0
    while first and (words := words + len(lines[first - 1].split())) < rules.spacing:
        first -= 1
    last, words = end, sum(len(line.split()) for line in lines[start + 1:end])
    while last < len(lines) and (words := words + len(lines[last].split())) < rules.chunk_words + rules.spacing - 1:
        last += 1
    return first, last


def chunk_places(docs: DataFrame, rules: ChunkRules) -> DataFrame:
    """``chunk_key`` (128 bits), ``doc_id`` and line offsets of every chunk; repeats inside a document included."""

    def make():
        def work(doc_id, text):
            if doc_id is not None and text is not None:
                lines = text.split("\n")
                for start, end in line_chunks(lines, rules):
                    yield doc_id, chunk_key(lines[start:end]), start, end

        return work

    return map_texts(docs, "doc_id long, chunk_key binary, start int, end int", make)


def chunk_key(lines: list[str]) -> bytes:
    return xxhash.xxh3_128_digest("\n".join(lines).encode("utf-8", "surrogatepass"))


def _first_texts(docs: DataFrame, firsts: DataFrame, rules: ChunkRules) -> DataFrame:
    """The text of every chunk in ``firsts`` with its surroundings, read from its document.

    ``lead`` is the number of lines before the chunk.
    """
    wanted = firsts.groupBy("doc_id").agg(F.collect_list(F.struct("chunk_key", "start", "end")).alias("chunks"))
    holders = docs.select("doc_id", "text").where("text is not null").join(wanted.hint("merge"), "doc_id")
    schema = pa.schema([("chunk_key", pa.binary()), ("first_text", pa.string()), ("lead", pa.int32())])

    def read(batches):
        for batch in batches:
            for text, chunks in zip(batch.column("text"), batch.column("chunks")):
                lines, found = text.as_py().split("\n"), []
                for c in chunks.as_py():
                    if chunk_key(lines[c["start"]:c["end"]]) == c["chunk_key"]:  # rows may repeat a doc_id with another text
                        first, last = surroundings(lines, c["start"], c["end"], rules)
                        found.append((c["chunk_key"], "\n".join(lines[first:last]), c["start"] - first))
                if found:
                    yield to_batch(found, schema)

    return holders.mapInArrow(read, "chunk_key binary, first_text string, lead int").dropDuplicates(["chunk_key"])


def repeated_chunks(docs: DataFrame, rules: ChunkRules = ChunkRules()) -> DataFrame:
    """Every later occurrence of a repeated chunk, with the first occurrence's text to compare.

    Columns: ``doc_id``, ``start``, ``end``, ``kept`` (lines of the same
    document before this one belong to the first occurrence), ``first_text``
    and ``lead``.  The first occurrence is that in the smallest ``doc_id``, and
    there the first one; it is not listed, nor is what overlaps it.  Until the
    texts of first occurrences are read, only keys and offsets are shuffled.
    """
    places = stored(chunk_places(docs, rules).distinct(), "line-chunks")
    first_docs = (places.groupBy("chunk_key").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n"))
                  .where("n > 1").drop("n"))
    firsts = stored(places.join(first_docs, ["chunk_key", "doc_id"]).groupBy("chunk_key", "doc_id")
                    .agg(F.min(F.struct("start", "end")).alias("place")).select("chunk_key", "doc_id", "place.*"), "first-chunks")
    known = firsts.select("chunk_key", F.col("doc_id").alias("first_doc"), F.col("end").alias("first_end"))
    later = (places.join(known, "chunk_key").where("doc_id <> first_doc or start >= first_end")
             .withColumn("kept", F.when(F.col("doc_id") == F.col("first_doc"), F.col("first_end")).otherwise(0)))
    return later.join(_first_texts(docs, firsts, rules), "chunk_key").select("doc_id", "start", "end", "kept", "first_text", "lead")


def agreeing_lines(lines: list[str], place: dict) -> range:
    """The lines around ``place`` that equal those of the first occurrence; none if the chunk itself differs.

    Blank lines before the passage stay, so that its neighbours remain apart.
    """
    start, end, lead, first = place["start"], place["end"], place["lead"], place["first_text"].split("\n")
    at = lead + end - start
    if lines[start:end] != first[lead:at]:
        return range(0)
    top = start
    while lead and top > place["kept"] and lines[top - 1] == first[lead - 1]:
        top, lead = top - 1, lead - 1
    while top < start and not lines[top].strip():
        top += 1
    while end < len(lines) and at < len(first) and lines[end] == first[at]:
        end, at = end + 1, at + 1
    return range(top, end)


def remove_repeated_lines(docs: DataFrame, rules: ChunkRules = ChunkRules()) -> DataFrame:
    """``docs`` with later occurrences of repeated passages cut from ``text``; ``n_chars`` follows if there is one.

    All rows and columns stay.  A document made of repeated passages alone is
    left with an empty text.  Null texts and rows without ``doc_id`` stay as
    they are.  Rows that repeat a ``doc_id`` count as one document and are
    cut alike.
    """
    marks = "repeated_chunks_of_document"
    cuts = (repeated_chunks(docs, rules).groupBy("doc_id")
            .agg(F.collect_list(F.struct("start", "end", "kept", "first_text", "lead")).alias(marks)))
    names = docs.columns
    joined = docs.join(cuts.hint("merge"), "doc_id", "left").select(*names, marks)

    def cut(batches):
        for batch in batches:
            changed = {}
            for row, found in enumerate(batch.column(marks)):
                if found.is_valid:
                    lines = batch.column("text")[row].as_py().split("\n")
                    drop = set()
                    for one in found.as_py():
                        drop.update(agreeing_lines(lines, one))
                    changed[row] = "\n".join(line for at, line in enumerate(lines) if at not in drop)
            columns = []
            for name in names:
                column = batch.column(name)
                if changed and name in ("text", "n_chars"):
                    values = column.to_pylist()
                    for row, text in changed.items():
                        values[row] = text if name == "text" else len(text)
                    column = pa.array(values, column.type)
                columns.append(column)
            yield pa.RecordBatch.from_arrays(columns, names)

    return joined.mapInArrow(cut, docs.schema)


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` without the passages that an earlier document already has."""
    return remove_repeated_lines(read_table(spark, folder, "documents"))
