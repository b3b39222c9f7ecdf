"""Benchmark decontamination: n-gram seeds, then local alignment.

Every n-gram of a test item is a seed, common or not, so each stretch that an
edit leaves whole can lead to the copy, whatever other copies the corpus holds.
N-grams that skip one word are seeds too, on both sides, so copies in which every
third word was replaced, added or left out are found as well.
Where a document holds a seed, the item is aligned with the words around that
place by Smith-Waterman; the score is high for edited and paraphrased copies
and low for chance matches.  Places that share too few words with the item to
reach the least score are passed over, which loses no match.

The items are a stated query set.  They are taken in blocks of bounded size,
and each block meets all documents, so memory does not grow with either side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from gridpanel.llm.common import map_texts, normal_words, read_table

MATCHES = "doc_id long, item_id long, score double, start_word long, end_word long"


@dataclass(frozen=True)
class Alignment:
    """``seed_words`` is the n-gram length.
    ``match``, ``mismatch`` and ``gap`` are the alignment's scores; ``least_score`` is the share of the
    best possible score from which a passage counts as a copy.  ``block`` is the number of items that
    are matched in one pass over the documents."""

    seed_words: int = 3
    match: int = 2
    mismatch: int = -1
    gap: int = -1
    least_score: float = 0.5
    block: int = 10_000


class Items:
    """The words of a block of items as numbers, and their n-grams as codes."""

    def __init__(self, items: list[tuple[int, str]], rules: Alignment):
        self.rules, self.numbers = rules, {}
        self.ids, self.words = [], []
        for item_id, text in items:
            words = normal_words(text)
            if words:
                self.ids.append(item_id)
                self.words.append(np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], np.int64))
        self.width = [min(rules.seed_words, len(w)) for w in self.words]
        grams = [[self.codes(w, n, skip) for skip in self.skips(n)] for w, n in zip(self.words, self.width)]
        self.grams = [np.concatenate(codes) for codes in grams]
        self.places = [np.concatenate([np.arange(len(c)) for c in codes]) for codes in grams]
        self.half = np.array([max(len(w) // 2, 1) for w in self.words])

    def encode(self, text: str) -> np.ndarray:
        """Numbers of a document's words, 0 for those in no item."""
        words = normal_words(text)
        get = self.numbers.get
        return np.fromiter((get(w, 0) for w in words), np.int64, len(words))

    def skips(self, width: int) -> tuple[int, ...]:
        """How many words an n-gram may leave out before its last word; short items are matched as they are."""
        return (0, 1) if width == self.rules.seed_words else (0,)

    def codes(self, words: np.ndarray, width: int, skip: int = 0) -> np.ndarray:
        """One exact code for each run of ``width`` words, -1 if it holds a word of no item.

        ``skip`` words before the last one are left out and do not show in the code.
        """
        last = len(words) - width - skip + 1
        if last < 1:
            return np.empty(0, np.int64)
        base, total, known = len(self.numbers) + 1, np.zeros(last, np.int64), np.ones(last, bool)
        for k in range(width):
            at = k + skip if k == width - 1 else k
            part = words[at:at + last]
            total, known = total * base + part, known & (part > 0)
        return np.where(known, total * 4 + width, -1)


def align(item: np.ndarray, passage: np.ndarray, rules: Alignment) -> tuple[int, int, int]:
    """Best local alignment: its score, and where it starts and ends in ``passage``.

    One row of the score table is computed at a time.  A gap in the passage
    runs along the row, which a running maximum resolves at once.
    """
    size = len(passage)
    score, begin = np.zeros(size + 1, np.int64), np.arange(size + 1)
    places = np.arange(size + 1)
    best = (0, 0, 0)
    for word in item:
        diagonal = score[:-1] + np.where(passage == word, rules.match, rules.mismatch)
        above = score[1:] + rules.gap
        here = np.concatenate([[0], np.maximum(np.maximum(diagonal, above), 0)])
        origin = np.concatenate([[0], np.where(diagonal >= above, begin[:-1], begin[1:])])
        origin = np.where(here > 0, origin, places)
        lifted = (here - rules.gap * places) * (size + 1) + (size - places)
        lead = size - np.maximum.accumulate(lifted) % (size + 1)
        score, begin = here[lead] + rules.gap * (places - lead), origin[lead]
        begin = np.where(score > 0, begin, places)
        score = np.maximum(score, 0)
        top = int(score.argmax())
        if score[top] > best[0]:
            best = int(score[top]), int(begin[top]), top
    return best


def _seeds(items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted n-gram codes with the item and the place in the item that each belongs to."""
    codes = np.concatenate(items.grams)
    owner = np.repeat(np.arange(len(items.grams)), [len(grams) for grams in items.grams])
    place = np.concatenate(items.places)
    order = np.argsort(codes, kind="stable")
    return codes[order], owner[order], place[order]


def _seeded_places(items: Items, seeds: tuple[np.ndarray, np.ndarray, np.ndarray], words: np.ndarray):
    """``(item, start)`` of the document's seeds; ``start`` counts half items from the document's first word.

    A long document is taken in parts, so that memory stays bounded; parts may repeat a place.
    """
    codes, owner, place = seeds
    for width, skip in {(width, skip) for width in items.width for skip in items.skips(width)}:
        grams = items.codes(words, width, skip)
        known = np.flatnonzero(grams >= 0)
        for part in range(0, len(known), 4096):
            at = known[part:part + 4096]
            first, last = np.searchsorted(codes, grams[at]), np.searchsorted(codes, grams[at], side="right")
            times = last - first
            if times.any():
                seed = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
                item = owner[seed]
                yield from set(zip(item.tolist(), ((np.repeat(at, times) - place[seed]) // items.half[item]).tolist()))


def _block_matches(docs: DataFrame, block: list[tuple[int, str]], rules: Alignment) -> DataFrame:
    items = Items(block, rules)
    shared = docs.sparkSession.sparkContext.broadcast((items, _seeds(items)))

    def make():
        items, seeds = shared.value
        present = np.zeros(len(items.numbers) + 1, bool)

        def may_match(item, passage):
            """Whether enough of the item's words occur in ``passage`` for the least score."""
            present[passage], present[0] = True, False
            shares = np.count_nonzero(present[items.words[item]]) >= rules.least_score * len(items.words[item])
            present[passage] = False
            return shares

        def work(doc_id, text):
            words = items.encode(text or "")
            best: dict[int, tuple[int, int, int]] = {}
            for item, start in _seeded_places(items, seeds, words):
                half = int(items.half[item])
                left = max((start - 1) * half, 0)
                passage = words[left:(start + 4) * half + 2]
                if may_match(item, passage):
                    score, begin, end = align(items.words[item], passage, rules)
                    if score > best.get(item, (0, 0, 0))[0]:
                        best[item] = score, left + begin, left + end
            for item, (score, begin, end) in best.items():
                share = score / (rules.match * len(items.words[item]))
                if share >= rules.least_score:
                    yield doc_id, items.ids[item], share, begin, end

        return work

    return map_texts(docs, MATCHES, make)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, rules: Alignment = Alignment()) -> DataFrame:
    """Every pair of a document and a test item of which it holds a copy, exact or edited.

    ``score`` is the alignment's share of a full match, ``start_word`` and
    ``end_word`` bound the passage in the document's words (end exclusive).
    Items and documents without words match nothing; an empty benchmark gives
    an empty result.  Rows that repeat an item or a document repeat their
    matches.  Other columns are ignored.
    """
    spark = docs.sparkSession
    found, block = None, []
    for row in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        if len(block) == rules.block:
            found, block = _joined(found, _matches_or_none(docs, block, rules)), []
    found = _joined(found, _matches_or_none(docs, block, rules))
    return found if found is not None else spark.createDataFrame([], MATCHES)


def _matches_or_none(docs, block, rules):
    return _block_matches(docs, block, rules) if any(normal_words(text) for _, text in block) else None


def _joined(one, two):
    return one.union(two) if one is not None and two is not None else one if two is None else two


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, rules: Alignment = Alignment()) -> DataFrame:
    """``docs`` without the documents that hold a copy of a test item.  Rows without ``doc_id`` stay."""
    found = benchmark_matches(docs, benchmark, rules).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def document_benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of ``documents`` that copy an item of ``benchmark``."""
    return benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
