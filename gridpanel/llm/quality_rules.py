"""Quality rules whose cutoffs carry a guarantee.

Every text gets plain counts (words, symbols, repeated lines, repeated word
triples, capitals).  Two fixed rules reject texts that are too short or mostly
repetition.  The remaining rules compare ratios with cutoffs that are learned
from labelled documents: in each stratum of text length, the cutoffs are
tightened together, level by level, for as long as an exact binomial test
shows that the share of good documents lost stays under a limit.  Testing the
levels in a fixed order and dividing the error among the strata keeps the
guarantee over all tests at once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.llm.common import map_texts, read_table, stored

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_capitals long, n_lines long"
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"

#: Ratio rules: name, numerator, denominator, and the loosest and strictest cutoff that may be chosen.
RATIOS = (
    ("symbols", "n_symbols", "word_chars", 0.50, 0.02),
    ("repeated lines", "n_dup_lines", "n_lines", 0.80, 0.10),
    ("repeated words", "n_repeat_words", "n_words", 0.50, 0.20),
    ("capitals", "n_capitals", "word_chars", 0.60, 0.15),
)


@dataclass(frozen=True)
class RiskLimits:
    """``max_loss`` bounds the share of good documents rejected in each stratum, with probability
    ``1 - error`` over all strata.  ``strata`` are the least words of each stratum; ``levels`` is the
    number of steps from the loosest to the strictest cutoffs."""

    max_loss: float = 0.01
    error: float = 0.05
    strata: tuple[int, ...] = (0, 200, 500, 1000)
    levels: int = 25


def _repeat_words(ids: np.ndarray) -> int:
    """Words inside a three-word window that occurs twice or more."""
    if len(ids) < 4:
        return 0
    if ids.max() < 1 << 21:
        windows = ids[:-2] << 42 | ids[1:-1] << 21 | ids[2:]
    else:
        pairs = np.unique(ids[:-1] << 31 | ids[1:], return_inverse=True)[1]
        windows = pairs[:-1] << 31 | ids[2:]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    hit = np.isin(windows, twice)
    covered = np.zeros(len(ids), bool)
    for shift in range(3):
        covered[shift:shift + len(hit)] |= hit
    return int(covered.sum())


def text_counter():
    """A function from a text to the counts named in ``COUNTS``; a null text has none."""
    def count(text: str | None) -> tuple[int, ...]:
        if not text:
            return 0, 0, 0, 0, 0, 0, 0
        raw = text.encode()
        words = raw.split()  # on ASCII white space only
        numbers: dict[bytes, int] = {}
        ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
        seen, repeated, lines = set(), 0, 0
        for line in raw.split(b"\n"):
            if line.strip():
                lines += 1
                repeated += line in seen
                seen.add(line)
        letters = np.frombuffer(raw, np.uint8)
        capitals = int(np.count_nonzero((letters - np.uint8(65)) < 26))
        return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), repeated,
                _repeat_words(ids), capitals, lines)

    return count


def quality_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of every text."""

    def make():
        count = text_counter()
        return lambda doc_id, text: ((doc_id, *count(text)),)

    return map_texts(docs, f"doc_id long, {COUNTS}", make)


def base_failed(n_words, n_repeat_words):
    """Shorter than 50 words, or more than half of the words repeated."""
    return (n_words < 50) | (100 * n_repeat_words > 50 * n_words)


def strictness(counts: dict, limits: RiskLimits):
    """The loosest level at which some ratio rule rejects the text; ``levels`` if none does.

    ``counts`` maps names to arrays.
    """
    level = np.full(len(counts["n_words"]), limits.levels)
    for _, top, bottom, loose, strict in RATIOS:
        ratio = counts[top] / np.maximum(counts[bottom], 1)
        cutoffs = np.linspace(loose, strict, limits.levels)
        level = np.minimum(level, np.searchsorted(-cutoffs, -ratio, side="right"))
    return level


def stratum_of(n_words, limits: RiskLimits):
    return np.searchsorted(np.array(limits.strata), n_words, side="right") - 1


def binomial_tail(lost: int, good: int, share: float) -> float:
    """The probability of at most ``lost`` among ``good`` if each is lost with probability ``share``."""
    if lost >= good:
        return 1.0
    logs = [math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1)
            + k * math.log(share) + (good - k) * math.log1p(-share) for k in range(lost + 1)]
    most = max(logs)
    return min(1.0, math.exp(most) * sum(math.exp(x - most) for x in logs))


def choose_level(good: list[int], bad: list[int], limits: RiskLimits) -> int:
    """The level for one stratum, or -1 if none is safe.

    ``good`` and ``bad`` count labelled documents by the loosest level that
    rejects them.  Of the levels that pass the test, the loosest one that
    rejects the most bad documents is taken.
    """
    lost = caught = 0
    best, chosen = 0, -1
    for level in range(limits.levels):
        lost, caught = lost + good[level], caught + bad[level]
        if binomial_tail(lost, sum(good), limits.max_loss) > limits.error / len(limits.strata):
            break
        if caught > best:
            best, chosen = caught, level
    return chosen


def fit_levels(counts: DataFrame, labels: DataFrame, limits: RiskLimits = RiskLimits()) -> list[int]:
    """The chosen level of each stratum.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; others are
    ignored).  Only a table of strata times levels reaches the driver.
    """
    names = [c for c in counts.columns if c != "doc_id"]

    def place(batches):
        for batch in batches:
            values = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in names}
            keep = pa.array(~base_failed(values["n_words"], values["n_repeat_words"]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(stratum_of(values["n_words"], limits)).filter(keep),
                 pa.array(strictness(values, limits)).filter(keep), batch.column("quality").filter(keep)],
                ["stratum", "level", "quality"])

    labelled = counts.join(labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int")), "doc_id")
    table = (labelled.select(*names, "quality").mapInArrow(place, "stratum long, level long, quality int")
             .groupBy("stratum", "level", "quality").count().collect())
    tally = np.zeros((len(limits.strata), limits.levels + 1, 2), int)
    for row in table:
        tally[row["stratum"], row["level"], row["quality"]] = row["count"]
    return [choose_level(t[:, 1].tolist(), t[:, 0].tolist(), limits) for t in tally]


def verdicts(values: dict, levels: list[int], limits: RiskLimits):
    """Arrays ``failed`` (by the fixed rules) and ``kept``."""
    failed = base_failed(values["n_words"], values["n_repeat_words"])
    chosen = np.array(levels)[stratum_of(values["n_words"], limits)]
    return failed, ~failed & (strictness(values, limits) > chosen)


def judged_documents(docs: DataFrame, labels: DataFrame, limits: RiskLimits = RiskLimits()) -> DataFrame:
    """``doc_id``, the counts, ``base_failed`` and ``kept`` for every document.

    Null and empty texts have no words and fail the length rule.  A stratum
    with too few labelled documents for the guarantee rejects nothing beyond
    the fixed rules.  Repeated rows are judged alike.
    """
    counts = stored(quality_counts(docs), "quality-counts")
    levels = fit_levels(counts, labels, limits)
    names = [c for c in counts.columns if c != "doc_id"]

    def judge(batches):
        for batch in batches:
            failed, kept = verdicts({n: batch.column(n).to_numpy(zero_copy_only=False) for n in names}, levels, limits)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(failed), pa.array(kept)],
                                             [*batch.schema.names, "base_failed", "kept"])

    schema = f"doc_id long, {COUNTS}, base_failed boolean, kept boolean"
    return counts.mapInArrow(judge, schema).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_capitals", "n_lines")


def keep_good_documents(docs: DataFrame, labels: DataFrame, limits: RiskLimits = RiskLimits()) -> DataFrame:
    """``docs`` without the documents that the rules reject; all columns stay as they are.

    The cutoffs are learned from all labelled documents.  Texts are counted
    for that and once more when they are judged, so that only counts meet the
    labels and no text is shuffled or stored.
    """
    levels = fit_levels(quality_counts(docs), labels, limits)
    names = [part.split()[0] for part in COUNTS.split(", ")]

    def judge(batches):
        count = text_counter()
        for batch in batches:
            counted = np.array([count(t.as_py()) for t in batch.column("text")], np.int64).reshape(-1, len(names))
            yield batch.filter(pa.array(verdicts(dict(zip(names, counted.T)), levels, limits)[1]))

    return docs.mapInArrow(judge, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdicts of ``documents``, with cutoffs learned from ``labels``."""
    return judged_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
