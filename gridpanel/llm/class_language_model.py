"""A language model over word classes, and the probability it gives to every text.

Exchange clustering deals the words to classes: each word moves to the class
that makes the class sequence of the corpus most likely, pass after pass.  A
text's probability is then the product of class transitions and of each word's
share in its class.  Both are smoothed, so that unknown words have a
probability too.

Counts cover every word of the training texts.  Frequent words are clustered
one by one.  The others move together with all rare words of the same ending,
which bounds the clustering whatever the size of the vocabulary.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.llm.common import BoundedCache, map_texts, read_table, stored

END = b""  #: closes every text; no word is empty


@dataclass(frozen=True)
class ClassRules:
    """``classes`` counts the closing token's own class.  Words with more than ``own_share`` of all tokens
    are clustered one by one, those with more than ``common_share`` are looked up in memory: at most
    ``1 / share`` words each.  ``endings`` groups hold the rest.  ``blocks`` tasks share a clustering pass."""

    classes: int = 64
    own_share: float = 2e-5
    common_share: float = 2e-6
    endings: int = 2048
    passes: int = 8
    blocks: int = 256


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, and the end."""
    return [*(text or "").encode().lower().split(), END]


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and its count ``n``, the end included."""

    def count(batches):
        seen = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(tokens(text.as_py()))
                if len(seen) > 500_000:
                    yield table(seen)
                    seen.clear()
        yield table(seen)

    def table(seen):
        return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())],
                                          ["word", "n"])

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Units:
    """What is clustered: the end, frequent words, and groups of rare words with one ending.

    ``common`` maps words to their place in ``counts``; the first ``own`` of them are units of their own.
    """

    common: dict[bytes, int]
    counts: np.ndarray
    own: int
    endings: int

    @property
    def size(self) -> int:
        return self.own + self.endings

    def lookup(self) -> BoundedCache:
        """The unit of any word."""
        def unit(word):
            place = self.common.get(word, self.own)
            return place if place < self.own else self.own + zlib.crc32(word[-3:]) % self.endings
        return BoundedCache(unit)


def choose_units(counts: DataFrame, total: int, rules: ClassRules) -> tuple[Units, np.ndarray, np.ndarray]:
    """Units with their token counts and numbers of different words."""
    frequent = counts.where((F.col("n") > rules.common_share * total) | (F.col("word") == F.lit(END)))
    rows = frequent.orderBy(F.col("word") != F.lit(END), F.desc("n"), "word").toArrow()
    n = rows.column("n").to_numpy()
    words = rows.column("word").to_pylist()
    if not words:  # no training texts
        words, n = [END], np.zeros(1, np.int64)
    own = 1 + int((n[1:] > rules.own_share * total).sum())
    units = Units({word: k for k, word in enumerate(words)}, n, own, rules.endings)
    tokens_of, words_of = np.zeros(units.size, np.int64), np.zeros(units.size, np.int64)
    lookup = units.lookup()
    members = np.fromiter(map(lookup.__getitem__, words), np.int64, len(words))
    np.add.at(tokens_of, members, n)
    np.add.at(words_of, members, 1)
    ending = F.crc32(F.expr("if(length(word) < 3, word, substring(word, -3, 3))")) % rules.endings
    rare = counts.where((F.col("n") <= rules.common_share * total) & (F.col("word") != F.lit(END)))
    for row in rare.groupBy(ending.alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        tokens_of[own + row["ending"]] += row["n"]
        words_of[own + row["ending"]] += row["words"]
    return units, tokens_of, words_of


def neighbour_counts(docs: DataFrame, units: Units, rules: ClassRules) -> DataFrame:
    """How often units follow each other, packed by blocks of units.

    Each row holds one ``block``: numbers ``unit * 2 * size + neighbour`` for what follows a unit, with
    ``size`` added for what precedes it, in ascending order, and their counts.
    """
    size, blocks = units.size, rules.blocks

    def count(batches):
        unit, held, length = units.lookup(), [], 0
        for batch in batches:
            for text in batch.column(0):
                words = tokens(text.as_py())
                row = np.fromiter(map(unit.__getitem__, words), np.int64, len(words))
                before = np.concatenate([[0], row[:-1]])  # a text starts after an end
                held.append(before * size + row)
                length += len(row)
                if length > 2_000_000:
                    yield packed(held)
                    held, length = [], 0
        if held:
            yield packed(held)

    def packed(held):
        pairs, n = np.unique(np.concatenate(held), return_counts=True)
        before, after = np.divmod(pairs, size)
        codes = np.concatenate([before * 2 * size + after, after * 2 * size + size + before])
        n = np.concatenate([n, n])
        block = codes // (2 * size) % blocks
        order = np.lexsort((codes, block))
        ends = np.searchsorted(block[order], np.arange(blocks + 1))
        rows = [(b, codes[part].tobytes(), n[part].tobytes())
                for b in range(blocks) if len(part := order[ends[b]:ends[b + 1]])]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], ["block", "codes", "n"])

    def merge(batches):
        block, codes, n = None, np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            for b, more, times in zip(*(batch.column(k).to_pylist() for k in range(3))):
                if b != block:
                    if block is not None:
                        yield one(block, codes, n)
                    block, codes, n = b, np.empty(0, np.int64), np.empty(0, np.int64)
                codes, place = np.unique(np.concatenate([codes, np.frombuffer(more, np.int64)]), return_inverse=True)
                n = np.bincount(place, np.concatenate([n, np.frombuffer(times, np.int64)])).astype(np.int64)
        if block is not None:
            yield one(block, codes, n)

    def one(block, codes, n):
        return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([codes.tobytes()]),
                                           pa.array([n.tobytes()])], ["block", "codes", "n"])

    schema = "block int, codes binary, n binary"
    return (docs.select("text").mapInArrow(count, schema).repartition(blocks, "block")
            .sortWithinPartitions("block").mapInArrow(merge, schema))


def class_context(codes: np.ndarray, n: np.ndarray, size: int, classes: int, class_of: np.ndarray):
    """Units of a block, and how often each class follows and precedes them."""
    unit, other = np.divmod(codes, 2 * size)
    members, place = np.unique(unit, return_inverse=True)
    place = (place * 2 + (other >= size)) * classes + class_of[other % size]
    return members, np.bincount(place, n, len(members) * 2 * classes).reshape(-1, 2, classes)


def weight(x: np.ndarray) -> np.ndarray:
    """x log x."""
    return x * np.log(np.maximum(x, 1))


def likelihood(table: np.ndarray) -> float:
    """The part of the corpus's log-likelihood that depends on the classes."""
    return float(weight(table).sum() - weight(table.sum(0)).sum() - weight(table.sum(1)).sum())


def exchange(members: np.ndarray, contexts: np.ndarray, table: np.ndarray, class_of: np.ndarray) -> list[tuple[int, int]]:
    """Move each unit to its best class, one after another; ``table`` follows the moves.  The end stays alone."""
    moved, table = [], table.copy()
    parts = weight(table)

    def add(to, after, before):
        table[to] += after
        table[:, to] += before
        parts[to], parts[:, to] = weight(table[to]), weight(table[:, to])

    for unit, (after, before) in zip(members, contexts):
        if unit == 0:
            continue
        own = class_of[unit]
        add(own, -after, -before)
        follow, precede = np.flatnonzero(after), np.flatnonzero(before)
        gain = (weight(table[:, follow] + after[follow]) - parts[:, follow]).sum(1)
        gain += (weight(table[precede] + before[precede, None]) - parts[precede]).sum(0)
        corner = table.diagonal()  # where both meet
        gain += weight(corner + after + before) + parts.diagonal() - weight(corner + after) - weight(corner + before)
        rows, columns = table.sum(1), table.sum(0)
        gain -= weight(rows + after.sum()) - weight(rows) + weight(columns + before.sum()) - weight(columns)
        gain[0] = -np.inf
        best = int(np.argmax(gain))
        if gain[best] <= gain[own] + 1e-6:
            best = own
        else:
            moved.append((int(unit), best))
        add(best, after, before)
    return moved


def cluster(neighbours: DataFrame, units: Units, rules: ClassRules) -> tuple[np.ndarray, np.ndarray]:
    """The class of each unit and the table of class transitions, by exchange clustering.

    In every pass each block moves its own units against the same transition
    table.  The best classes over all passes are returned.
    """
    classes, size = rules.classes, units.size
    class_of = np.arange(size) % (classes - 1) + 1
    class_of[0] = 0

    def run(work, schema):
        def blocks(batches):
            for batch in batches:
                for codes, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    rows = work(*class_context(np.frombuffer(codes, np.int64), np.frombuffer(n, np.int64), size, classes, class_of))
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in rows],
                                                     [part.split()[0] for part in schema.split(", ")])
        return neighbours.select("codes", "n").mapInArrow(blocks, schema)

    def transitions(members, contexts):
        table = np.zeros((classes, classes))
        np.add.at(table, class_of[members], contexts[:, 0])
        return np.arange(classes * classes), table.ravel().astype(np.int64)

    best = None
    for step in range(rules.passes + 1):
        table = np.zeros(classes * classes)
        for row in run(transitions, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
            table[row["cell"]] = row["n"]
        table = table.reshape(classes, classes)
        value = likelihood(table)
        if best is None or value > best[0]:
            best = value, class_of, table
        if step == rules.passes:
            break

        def moves(members, contexts):
            found = exchange(members, contexts, table, class_of)
            return [u for u, _ in found], [c for _, c in found]

        found = run(moves, "unit long, class long").collect()
        if not found:
            break
        class_of = class_of.copy()
        for row in found:
            class_of[row["unit"]] = row["class"]
    return best[1], best[2]


@dataclass
class ClassModel:
    """``step[a, b]`` is the log10 probability that class b follows class a; ``share[c]`` the log10 of what a
    word's count in class c is divided by; ``counts`` has every training word."""

    units: Units
    class_of: np.ndarray
    step: np.ndarray
    share: np.ndarray
    counts: DataFrame
    total: int
    different: int
    rules: ClassRules


def fit_class_model(docs: DataFrame, rules: ClassRules = ClassRules()) -> ClassModel:
    """Count and cluster the words of ``docs`` and estimate the probabilities.

    Transitions are mixed with the plain class frequencies after Witten and
    Bell; a word's share in its class gets one added, and each class keeps one
    such share for unknown words.
    """
    counts = stored(word_counts(docs), "word-counts")
    total, different = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).head()
    units, tokens_of, words_of = choose_units(counts, total, rules)
    class_of, table = cluster(stored(neighbour_counts(docs, units, rules), "neighbours"), units, rules)
    plain = (table.sum(0) + 1) / (table.sum() + rules.classes)
    varied = np.maximum((table > 0).sum(1, keepdims=True), 1)
    step = np.log10((table + varied * plain) / (table.sum(1, keepdims=True) + varied))
    share = np.log10(np.bincount(class_of, tokens_of, rules.classes) + np.bincount(class_of, words_of, rules.classes) + 1)
    return ClassModel(units, class_of, step, share, counts, total, different, rules)


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score`` and ``perplexity``.

    ``score`` is the model's log10 probability of the text, ``base_score`` that
    of a plain model which takes each word by its smoothed frequency.  A null or
    empty text is its end alone.  Repeated rows are scored alike.  A model
    without training texts knows no word.
    """
    units, class_of, step, share = model.units, model.class_of, model.step, model.share
    logs = np.log10(units.counts + 1.0)

    def make():
        unit, common = units.lookup(), units.common

        def work(doc_id, text):
            words = tokens(text)
            path = class_of[np.fromiter(map(unit.__getitem__, words), np.int64, len(words))]
            path = np.concatenate([[0], path])
            places = np.fromiter((common.get(w, -1) for w in words), np.int64, len(words))
            known = places >= 0
            rest = [words[k] for k in np.flatnonzero(~known)]
            return ((doc_id, len(words), int((units.counts[places[known]] > 0).sum()), float(logs[places[known]].sum()),
                     float(step[path[:-1], path[1:]].sum() - share[path[1:]].sum()), rest),)

        return work

    partial = stored(map_texts(docs, "doc_id long, n_tokens long, n_known long, seen double, classes double, rest array<binary>",
                               make).withColumn("row", F.monotonically_increasing_id()), "text-classes")
    rare = model.counts.where((F.col("n") <= model.rules.common_share * model.total) & (F.col("word") != F.lit(END)))
    looked_up = (partial.select("row", F.explode("rest").alias("word")).join(rare, "word").groupBy("row")
                 .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("rarely")))
    seen = F.col("seen") + F.coalesce("rarely", F.lit(0.0))
    return (partial.drop("rest").join(looked_up, "row", "left")
            .select("doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
                    F.lit(model.total).cast("long").alias("train_tokens"),
                    (seen - F.col("n_tokens") * log10(model.total + model.different + 1)).alias("base_score"),
                    (F.col("classes") + seen).alias("score"))
            .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all ``documents``; every seventh part of them, by a hash of ``doc_id``, is held out from training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_texts(docs, fit_class_model(docs.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
