"""Toxicity scores from a weighted finite-state pattern grammar.

A text is cut into clauses, and each clause runs through two small automata.
The insult automaton reads abusive words with their weights; someone addressed
near such a word strengthens it.  The threat automaton needs no abusive word:
it accepts a clause in which a speaker states an intent, a harm and whom it
shall meet, close together.  Both are composed with negation, which weakens
what it reaches, and with reported speech, which weakens the whole clause.

Abusive words and word stems are learned from labelled texts, so insults are
known in languages for which no list exists.  Such a word counts, with less
weight, even where nobody is addressed, because labelled texts show many of
this kind.  Insults give a document its strongest clause and the sum over all
clauses, from which a probability is calibrated; a threat adds to that by itself.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.llm.common import map_texts, read_table, stored

CLAUSE = re.compile(r"[.!?;:\n]+")
LETTERS = re.compile(r"[^\W\d_]+")

#: Closed word classes of the grammar, for English, German, French and Spanish.
TARGETS = frozenset("you your he she they him her them du dich dir ihr euch sie tu te toi vous il elle ils tú ti usted "
                    "ustedes él ella ellos".split())
NEGATIONS = frozenset("not no never nobody nicht kein keine nie ne pas jamais nunca jamás".split())
SPEECH = frozenset("said says saying told called quoted wrote reported sagte sagt nannte schrieb dit disait écrit "
                   "appelé dijo dice llamó escribió".split())

#: Words of the threat automaton in the same languages: who speaks, what announces an intent (the second set names the
#: speaker too), harm done to people, and whom it meets.
SPEAKERS = frozenset("i we ich wir je nous yo nosotros".split())
INTENTS = frozenset("will ll shall going gonna werden allons vamos".split())
OWN_INTENTS = frozenset("werde vais voy".split())
HARM = frozenset("kill hurt stab shoot strangle murder torture cripple töten umbringen verletzen verprügeln erstechen "
                 "erschießen tuer frapper blesser égorger poignarder matar matarte matarlo matarla herir apuñalar".split())
OBJECTS = frozenset("you him her them dich dir ihn sie euch te toi vous le la les ti usted ustedes ellos matarte matarlo "
                    "matarla".split())
#: The probability that a threat, neither negated nor reported, is toxic.
THREAT = 0.9

#: Factors that negation, reported speech and a target apply to a match.
TARGETED, NEGATED, REPORTED = 1.25, 0.5, 0.6
#: Words after a target or a negation for which it still counts.
REACH = 4
#: Lengths of the stems that may stand for a family of abusive words.
STEMS = range(4, 8)


@dataclass(frozen=True)
class Grammar:
    """Weights of abusive words and stems (stems end in ``*``), and the calibration of document features."""

    weights: dict[str, float]
    calibration: tuple[float, ...] = (-3.0, 0.0, 1.0, 0.0)


def forms(word: str) -> list[str]:
    """The word and its stems, longest first."""
    return [word, *(word[:n] + "*" for n in reversed(STEMS) if n < len(word))]


def threat_strength(words: list[str]) -> float:
    """Run one clause through the threat automaton: 1 for a threat, less if it is negated or reported, 0 for none.

    Its state is how many more words the speaker, the intent, the harm, the
    person it meets and a negation reach.
    """
    speaker = intent = harm = target = negation = 0
    strength, factor = 0.0, 1.0
    for word in words:
        speaker, intent, harm, target, negation = (max(n - 1, 0) for n in (speaker, intent, harm, target, negation))
        if word in SPEAKERS:
            speaker = REACH
        elif word in OWN_INTENTS or speaker and word in INTENTS:
            intent = 2 * REACH
        elif word in NEGATIONS:
            negation = 2 * REACH
        elif word in SPEECH:
            factor = REPORTED
        if word in HARM and intent:
            harm = REACH
        if word in OBJECTS:
            target = REACH
        if intent and harm and target:
            strength = max(strength, NEGATED if negation else 1.0)
    return strength * factor


def document_threat(text: str) -> float:
    """The strongest threat of all clauses."""
    lowered = text.lower()
    if not any(word in lowered for word in HARM):
        return 0.0
    return max(threat_strength(LETTERS.findall(clause)) for clause in CLAUSE.split(lowered))


def clause_score(words: list[str], weigh) -> float:
    """Run one clause through the insult automaton.

    Its state is how many more words a target and a negation reach, and
    whether a speech verb has been read.
    """
    total, target, negation, reported = 0.0, 0, 0, False
    pending = 0.0
    for word in words:
        if word in TARGETS:
            total += pending * (TARGETED - 1)  # "an idiot, you": the target follows
            pending, target = 0.0, REACH + 1
        elif word in NEGATIONS:
            negation = REACH + 1
        elif word in SPEECH:
            reported = True
        elif weight := weigh[word]:
            weight *= (TARGETED if target else 1) * (NEGATED if negation else 1)
            total, pending = total + weight, 0.0 if target else weight
        target, negation = max(target - 1, 0), max(negation - 1, 0)
    return total * (REPORTED if reported else 1)


class Weigher(dict):
    """The weight of a word: that of its longest known form, else 0.  Only known words are kept."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights
        self.least = {form[:4] for form in weights}

    def __missing__(self, word):
        if word[:4] not in self.least:
            return 0.0
        weight = next((self.weights[form] for form in forms(word) if form in self.weights), 0.0)
        if len(self) < 200_000:
            self[word] = weight
        return weight


def document_features(text: str, weigh: Weigher) -> tuple[float, float, float]:
    """Whether any clause matched, the strongest clause, and the logarithm of one plus the sum over clauses."""
    strongest = total = 0.0
    lowered = text.lower()
    words = set(LETTERS.findall(lowered))
    if any(map(weigh.__getitem__, words)):
        for clause in CLAUSE.split(lowered):
            score = clause_score(LETTERS.findall(clause), weigh)
            strongest, total = max(strongest, score), total + score
    return float(total > 0), strongest, float(np.log1p(total))


def probability(features: np.ndarray, calibration) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(calibration[0] + features @ np.array(calibration[1:]), -30, 30)))


def _calibrate(features: np.ndarray, toxic: np.ndarray, ridge: float = 0.1, steps: int = 50) -> tuple[float, ...]:
    """Logistic regression by Newton's method, with a small penalty so that separable data stay finite."""
    design = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(design.shape[1])
    for _ in range(steps):
        share = probability(features, weights)
        slope = design.T @ (toxic - share) - ridge * weights
        curve = (design * (share * (1 - share))[:, None]).T @ design + ridge * np.eye(len(weights))
        move = np.linalg.solve(curve, slope)
        weights = weights + np.clip(move, -2, 2)
        if abs(move).max() < 1e-6:
            break
    return tuple(weights.tolist())


def fit_grammar(docs: DataFrame, labels: DataFrame, texts_per_label: int = 10_000, least_texts: int = 4,
                least_ratio: float = 20.0, most_forms: int = 20_000) -> Grammar:
    """Learn abusive forms and the calibration from ``docs`` and ``labels`` (``doc_id``, ``toxic``).

    At most about ``texts_per_label`` whole texts of each label are used,
    drawn by a hash of ``doc_id``.  A word or stem becomes abusive if at
    least ``least_texts`` toxic texts hold it and it is ``least_ratio`` times
    as frequent among toxic as among other texts; the ``most_forms`` most
    telling ones are kept.  Copies of a text count once.  Rows with a null text or label are ignored.
    """
    usable = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int"))
    sizes = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Grammar({})
    share = F.when(F.col("toxic") == 1, min(1.0, texts_per_label / sizes[1])).otherwise(min(1.0, texts_per_label / sizes[0]))
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    sample = stored(docs.select("doc_id", "text").where("text is not null")
                    .join(F.broadcast(drawn), "doc_id")  # about 2 * texts_per_label rows of two numbers
                    .withColumn("copy", F.xxhash64("text")).dropDuplicates(["copy"]), "toxicity-sample")
    used = {k: min(n, texts_per_label) for k, n in sizes.items()}

    def count(batches):
        import pyarrow as pa

        seen = Counter(), Counter()
        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                seen[toxic].update({form for word in set(LETTERS.findall(text.as_py().lower())) for form in forms(word)})
            if len(seen[0]) + len(seen[1]) > 500_000:
                yield table(seen, pa)
                seen = Counter(), Counter()
        yield table(seen, pa)

    def table(seen, pa):
        names = list(seen[0].keys() | seen[1].keys())
        return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([seen[1][n] for n in names], pa.int64()),
                                           pa.array([seen[0][n] for n in names], pa.int64())], ["form", "toxic", "other"])

    ratio = (F.col("toxic") / used[1]) / ((F.col("other") + 0.5) / used[0])
    found = (sample.select("toxic", "text").mapInArrow(count, "form string, toxic long, other long")
             .groupBy("form").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
             .withColumn("ratio", ratio).where((F.col("toxic") >= least_texts) & (F.col("ratio") >= least_ratio))
             .orderBy(F.desc(F.col("toxic") * F.log("ratio")), "form").limit(most_forms).collect())
    weights = {r["form"]: float(np.log(r["ratio"])) / 3 for r in found}

    def make():
        weigh = Weigher(weights)
        return lambda toxic, text: ((toxic, *document_features(text, weigh)),)

    points = map_texts(sample, "toxic int, matched double, strongest double, total double", make, key="toxic").toPandas()
    return Grammar(weights, _calibrate(points[["matched", "strongest", "total"]].to_numpy(float), points["toxic"].to_numpy(float)))


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row.

    Null and empty texts match no clause and get the score of a text without
    abuse.  Repeated rows are scored alike; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(grammar)

    def make():
        weigh, calibration = Weigher(shared.value.weights), shared.value.calibration

        def work(doc_id, text):
            insult = float(probability(np.array(document_features(text or "", weigh)), calibration))
            yield doc_id, 1 - (1 - insult) * (1 - THREAT * document_threat(text or ""))

        return work

    return map_texts(docs, "doc_id long, score double", make)


def document_toxicity(spark: SparkSession, folder: str, cutoff: float = 0.7) -> DataFrame:
    """A toxicity score for every text of ``documents``.

    The grammar learns from ``labels``; a third of the documents, chosen by a
    checksum of their id, is held out of that.
    """
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    return score_toxicity(docs, fit_grammar(docs, labels.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= cutoff).cast("int").alias("predicted"))
