"""Mining of phrases whose words occur together more often than chance.

Every task counts the phrases of its texts in a trie of word numbers.  The
leaves are hash tables; a table that grows too large bursts into one table for
each next word.  The first level of the trie follows the words themselves, so
the same phrases lie under the same branch in every task.  When a task holds
too many phrases, whole branches leave as sorted runs, and the runs of a branch
are merged into exact counts over the corpus.

A phrase that occurs ``least`` times has only parts that do, so the rest is
dropped after the merge, and scores are computed on what is left.
"""

from __future__ import annotations

import zlib
from array import array
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpanel.llm.common import mix, read_table, stored

BREAKS = bytes.maketrans(b".,;:!?\n\v\f\r\t", b"\n" * 10 + b" ")
WORD_BITS = 21  # a task numbers at most two million words before it starts afresh
BLOCK = 250_000  # words that are sorted into the trie at once
RUN = "branch int, lang string, words binary, phrases binary, n binary"
RUN_TYPES = (pa.int32(), pa.string(), pa.binary(), pa.binary(), pa.binary())


@dataclass(frozen=True)
class PhraseRules:
    """Phrases of 2 to 3 words that occur ``least`` times or more; ``best`` of each language are returned.
    A phrase is dropped if a longer one holds it and has ``covering`` percent of its count or more.
    A leaf bursts beyond ``burst`` phrases; a task spills beyond ``held`` phrases."""

    least: int = 10
    best: int = 2000
    covering: int = 50
    burst: int = 65_536
    held: int = 1_500_000


@dataclass
class Branch:
    """A hash table of phrases, or one branch for each next word once it has burst."""

    depth: int = 0
    table: Counter | None = field(default_factory=Counter)
    below: dict[int, Branch] = field(default_factory=dict)

    def add(self, phrases: np.ndarray, burst: int) -> int:
        """Count packed phrases; returns by how many different ones the branch grew."""
        if self.table is not None:
            before = len(self.table)
            self.table.update(phrases.tolist())
            grown = len(self.table) - before
            if len(self.table) > burst and self.depth < 2:
                held, self.table = self.table, None
                keys = np.fromiter(held, np.int64, len(held))
                for branch, part in self.split(keys):
                    branch.table.update({k: held[k] for k in part.tolist()})
            return grown
        return sum(branch.add(part, burst) for branch, part in self.split(phrases))

    def split(self, phrases: np.ndarray):
        """The branch of each next word with its share of the phrases."""
        word = phrases >> WORD_BITS * (2 - self.depth) & (1 << WORD_BITS) - 1
        order = np.argsort(word, kind="stable")
        cuts = np.flatnonzero(np.diff(word[order])) + 1
        for part in np.split(order, cuts):
            if len(part):
                yield self.below.setdefault(int(word[part[0]]), Branch(self.depth + 1)), phrases[part]

    def size(self) -> int:
        return len(self.table) if self.table is not None else sum(branch.size() for branch in self.below.values())

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """All phrases and their counts."""
        if self.table is not None:
            size = len(self.table)
            return np.fromiter(self.table.keys(), np.int64, size), np.fromiter(self.table.values(), np.int64, size)
        parts = [branch.items() for branch in self.below.values()]
        return np.concatenate([p for p, _ in parts]), np.concatenate([n for _, n in parts])


class Numbers(dict):
    """Numbers the words of one language from the next free number of ``trie`` on."""

    def __init__(self, trie: PhraseTrie, lang: str):
        super().__init__({b"\n": 0})
        self.trie, self.place = trie, len(trie.langs)
        self.seed = zlib.crc32(lang.encode())

    def __missing__(self, word: bytes) -> int:
        trie = self.trie
        number = self[word] = len(trie.words)
        trie.words.append(word)
        trie.hashes.append(zlib.crc32(word, self.seed))
        trie.lang_of.append(self.place)
        return number


class PhraseTrie:
    """Counts all phrases of up to three words, by language.

    Words are numbered from 1 in the order in which they come, apart for each
    language.  A phrase is its words' numbers packed from the left, with zeros
    for absent words.
    """

    def __init__(self, branches: int, rules: PhraseRules):
        self.branches, self.rules = branches, rules
        self.clear()

    def clear(self) -> None:
        self.langs: dict[str, Numbers] = {}
        self.words, self.hashes, self.lang_of = [b""], array("Q", [0]), array("I", [0])
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.held = 0
        self.top: dict[int, Branch] = {}

    def add(self, lang: str, text: str):
        """Count a text, and yield sorted runs once too much is held."""
        words = text.encode().lower().translate(BREAKS).replace(b"\n", b" \n ").split(b" ")
        words = [w for w in words if w]
        for start in range(0, len(words), BLOCK):
            if lang not in self.langs:
                self.langs[lang] = Numbers(self, lang)
            part = words[start:start + BLOCK + 2]  # phrases may reach into the next block, but don't start there
            numbers = np.fromiter(map(self.langs[lang].__getitem__, part), np.int64, len(part))
            numbers[BLOCK:] *= -1
            self.waiting += [numbers, np.zeros(1, np.int64)]
            self.n_waiting += len(part)
            if self.n_waiting >= BLOCK:
                self.count_waiting()
                if len(self.words) > (1 << WORD_BITS) - 2 * BLOCK - 4:
                    yield from self.spill()
                    self.clear()
                elif self.held > self.rules.held:
                    yield from self.spill(self.rules.held // 3)

    def count_waiting(self) -> None:
        """Sort what has been read since the last call into the trie."""
        numbers = np.concatenate([*self.waiting, np.zeros(2, np.int64)])
        self.waiting, self.n_waiting = [], 0
        starts = np.flatnonzero(numbers > 0)
        numbers = np.abs(numbers)
        first, second, third = numbers[starts], numbers[starts + 1], numbers[starts + 2]
        pair = second > 0
        triple = pair & (third > 0)
        hashes = np.frombuffer(self.hashes.tobytes(), np.uint64)
        one, two = first << 2 * WORD_BITS, first << 2 * WORD_BITS | second << WORD_BITS
        h1, h2, h3 = hashes[first], hashes[second], hashes[third]
        phrases = np.concatenate([one, two[pair], (two | third)[triple]])
        branch = np.concatenate([self.branch(h1, h1), self.branch(h1, h2)[pair],
                                 self.branch(h1 * np.uint64(0x9E3779B97F4A7C15) + h2, h3)[triple]])
        order = np.argsort(branch, kind="stable")
        ends = np.searchsorted(branch[order], np.arange(self.branches + 1))
        for k in np.flatnonzero(np.diff(ends)).tolist():
            self.held += self.top.setdefault(k, Branch()).add(phrases[order[ends[k]:ends[k + 1]]], self.rules.burst)

    def branch(self, begin: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The branch of phrases with the hashes ``begin`` of all words but the last, and ``last``.

        The last word chooses one of sixteen parts, so that a very common
        beginning cannot fill one branch.
        """
        return (mix(begin * np.uint64(16) + last % np.uint64(16)) % np.uint64(self.branches)).astype(np.int32)

    def spill(self, least: int = 0):
        """Yield the largest branches as sorted runs, until at most ``least`` phrases are held."""
        lang_of, langs = np.frombuffer(self.lang_of.tobytes(), np.uint32), list(self.langs)
        for k in sorted(self.top, key=lambda k: -self.top[k].size()):
            if self.held <= least:
                return
            phrases, n = self.top.pop(k).items()
            self.held -= len(phrases)
            order = np.argsort(phrases)
            phrases, n = phrases[order], n[order]
            lang = lang_of[phrases >> 2 * WORD_BITS]
            for place in np.unique(lang).tolist():
                yield k, langs[place], *self.run(phrases[lang == place], n[lang == place])

    def run(self, phrases: np.ndarray, n: np.ndarray) -> tuple[bytes, bytes, bytes]:
        """A run has its own word list, so that any task can read it: packed words, their places, and counts."""
        columns = np.concatenate([phrases >> WORD_BITS * k & (1 << WORD_BITS) - 1 for k in (2, 1, 0)] + [np.zeros(1, np.int64)])
        used, place = np.unique(columns, return_inverse=True)
        words = b" ".join(map(self.words.__getitem__, used[1:].tolist()))
        pack = zstandard.ZstdCompressor(level=1).compress
        return pack(words), pack(place[:-1].astype("<u4").tobytes()), pack(n.astype("<u8").tobytes())


def phrase_runs(docs: DataFrame, branches: int, rules: PhraseRules) -> DataFrame:
    """The sorted runs of all tasks."""

    def count(batches):
        trie = PhraseTrie(branches, rules)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                yield from map(table, trie.add(lang, text.as_py() or ""))
        if trie.waiting:
            trie.count_waiting()
        yield from map(table, trie.spill())

    def table(run):
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(run, RUN_TYPES)],
                                          [part.split()[0] for part in RUN.split(", ")])

    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(count, RUN)


def merge_runs(runs: list[tuple[bytes, bytes, bytes]], least: int):
    """Sum the counts of runs of one branch and language.

    Returns the word occurrences in all runs, and the phrases with ``least`` occurrences and more.
    """
    unpack = zstandard.ZstdDecompressor().decompress
    known: dict[bytes, int] = {b"": 0}
    phrases, counts = [], []
    for words, places, n in runs:
        listed = unpack(words).split(b" ")
        number = np.fromiter((known.setdefault(w, len(known)) for w in [b"", *listed]), np.int64, len(listed) + 1)
        phrases.append(number[np.frombuffer(unpack(places), "<u4").reshape(3, -1)])
        counts.append(np.frombuffer(unpack(n), "<u8").astype(np.int64))
    (first, second, third), n, size = np.concatenate(phrases, 1), np.concatenate(counts), len(known)
    total = int(n[second == 0].sum())
    pair = first * size + second
    if size >= 1 << WORD_BITS:
        pair = np.unique(pair, return_inverse=True)[1]
    code = pair * size + third
    order = np.argsort(code)
    starts = np.flatnonzero(np.diff(code[order], prepend=-1))
    n = np.add.reduceat(n[order], starts)
    often = n >= least
    kept = order[starts[often]]
    words = [w.decode() for w in known]
    return total, [([words[k] for k in phrase if k], times) for *phrase, times in
                   zip(first[kept].tolist(), second[kept].tolist(), third[kept].tolist(), n[often].tolist())]


def phrase_counts(docs: DataFrame, rules: PhraseRules) -> DataFrame:
    """``lang``, ``words`` and ``n`` of every phrase of up to three words that occurs ``least`` times.

    Rows without words hold parts of the language's number of words.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "lang string, words array<string>, n long"

    def merge(batches):
        here, held = None, []
        for batch in batches:
            for branch, lang, *run in zip(*(column.to_pylist() for column in batch.columns)):
                if (branch, lang) != here and held:
                    yield table(here[1], held)
                    held = []
                here = branch, lang
                held.append(run)
        if held:
            yield table(here[1], held)

    def table(lang, runs):
        total, phrases = merge_runs(runs, rules.least)
        phrases.append(([], total))
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(phrases)), pa.array([w for w, _ in phrases], pa.list_(pa.string())),
             pa.array([n for _, n in phrases], pa.int64())], ["lang", "words", "n"])

    return (phrase_runs(docs, parts, rules).repartitionById(parts, F.col("branch")).sortWithinPartitions("branch", "lang")
            .mapInArrow(merge, schema))


def cohesion(a, first, rest):
    """floor(1,000,000 a a / (first rest)), exact for counts of up to 15 digits."""
    a, first, rest = (F.col(c).cast("decimal(15,0)") for c in (a, first, rest))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), first * rest)


def mine_phrases(docs: DataFrame, rules: PhraseRules = PhraseRules()) -> DataFrame:
    """The most cohesive phrases of every language.

    Texts are cut at punctuation and line breaks, and A-Z count as lower case.
    ``a`` is how often the phrase occurs.  It is cut in two where its parts,
    with the counts ``l`` and ``r``, explain it best (the first such place);
    ``score`` compares ``a`` with them.  ``n`` counts the language's words.
    Equal scores rank by ``a``, then by the phrase in UTF-8 order.  Null texts
    are empty, a null ``lang`` is ``und``, and repeated rows count each time.
    """
    counts = stored(phrase_counts(docs, rules), "phrase-counts")
    totals = counts.where(F.size("words") == 0).groupBy("lang").agg(F.sum("n").alias("n"))
    joined = F.array_join("words", " ")
    known = counts.where(F.size("words") > 0).select("lang", joined.alias("phrase"), F.size("words").alias("length"),
                                                     "words", "n")
    phrases = known.where("length > 1").withColumnRenamed("n", "a")

    part = lambda words, start, length: F.array_join(F.slice(words, start, length), " ")
    cuts = phrases.select("lang", "phrase", "a", "length", F.explode(F.transform(
        F.sequence(F.lit(1), F.col("length") - 1),
        lambda k: F.struct(k.alias("k"), part("words", 1, k).alias("first"),
                           part("words", k + 1, F.col("length") - k).alias("rest")))).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "length", "cut.*")
    scored = (cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .withColumn("score", cohesion("a", "l", "r"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    longer = (phrases.where("length = 3")
              .select("lang", "a", F.explode(F.array(part("words", 1, 2), part("words", 2, 2))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    left = (scored.join(longer, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < rules.covering * F.col("a"), F.lit(True)))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)  # no task ranks a whole language
    best = left.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= rules.best)
    best = (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= rules.best))
    return best.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The most cohesive phrases of all ``documents``."""
    return mine_phrases(read_table(spark, folder, "documents"))
