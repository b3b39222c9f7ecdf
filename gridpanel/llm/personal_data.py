"""Personal data in texts, found by weak supervision.

Four strict patterns (e-mail, IP address, payment card, phone number) always
count.  Looser candidates, such as numbers without a country code, are judged
by labelers that vote or abstain: the shape of the span, a gazetteer of
dialling and issuer prefixes, and words of the context.  Expectation
maximisation over all vote patterns of the corpus estimates how reliable each
labeler is, and the resulting probabilities train a final classifier on
features of the span.  A candidate is added if the classifier accepts it.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.llm.common import map_texts, read_table, stored

KINDS = ("email", "ip", "card", "phone")

#: Strict patterns.  Where a run of characters could start a match anywhere, the first form starts only at the
#: run's beginning, which keeps long runs linear; the second is tried right after a match, where a run may go on.
EMAIL_REST = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])" + EMAIL_REST)
EMAIL_AGAIN = re.compile(EMAIL_REST)
IP_REST = r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
IP = re.compile(r"(?<![0-9])" + IP_REST)
IP_AGAIN = re.compile(IP_REST)
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Looser candidates: obfuscated addresses, and numbers in groups without a country code.
LOOSE_EMAIL = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]{1,63}(?:(?: ?[\[(](?:dot|DOT)[\])] ?|\.)[A-Za-z0-9-]{1,63}){1,5}")
LOOSE_PHONE = re.compile(r"(?<![0-9.+(])\(?[0-9]{2,5}\)?(?:[ .-][0-9]{2,5}){1,4}(?![0-9.])")
DIGIT = re.compile(r"[0-9]")

#: Words that speak for a span of personal data right before it, and words that speak against one.
FOR_WORDS = re.compile(r"\b(?:phone|tel|telephone|call|mobile|cell|fax|contact|mail|e-?mail|write|telefon|anrufen|téléphone|"
                       r"appelez|teléfono|llame|correo)\b", re.I)
AGAINST_WORDS = re.compile(r"\b(?:version|page|pages|chapter|section|isbn|issn|order|invoice|figure|table|year|seite|kapitel|"
                           r"página|capítulo)\b", re.I)
#: How far the context reaches to the left.
CONTEXT = 30


def luhn(digits: str) -> bool:
    """The check digit of payment cards."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _matches(first: re.Pattern, again: re.Pattern, text: str):
    found = first.search(text)
    while found:
        yield found
        end = found.end()
        found = again.match(text, end) or first.search(text, end)


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all strict matches, leftmost and non-overlapping for each kind, in order."""
    spans = []
    if "@" in text:
        spans += [(m.start(), 0, m.end()) for m in _matches(EMAIL, EMAIL_AGAIN, text)]
    if DIGIT.search(text):
        for m in _matches(IP, IP_AGAIN, text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                spans.append((m.start(), 1, m.end()))
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append((m.start(), 2, m.end()))
        if "+" in text:
            for m in PHONE.finditer(text):
                if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                    spans.append((m.start(), 3, m.end()))
    return sorted(spans)


@dataclass(frozen=True)
class Candidate:
    """A loose span with the labelers' votes (1 for, -1 against, 0 abstains) and the classifier's features."""

    start: int
    kind: int
    end: int
    votes: tuple[int, ...]
    features: tuple[int, ...]

    def pattern(self) -> str:
        """Votes and features as text; there are only a few hundred different ones."""
        return " ".join(map(str, (self.kind, *self.votes, *self.features)))


def loose_candidates(text: str, taken: list[tuple[int, int, int]]) -> list[Candidate]:
    """Loose spans that touch no strict one, judged by all labelers."""
    found = []
    if ("at]" in text or "at)" in text or "AT]" in text or "AT)" in text):
        found += [(m.start(), 0, m.end()) for m in LOOSE_EMAIL.finditer(text)]
    if DIGIT.search(text):
        found += [(m.start(), 3, m.end()) for m in LOOSE_PHONE.finditer(text)]
    candidates, at = [], 0
    for start, kind, end in sorted(found):
        while at < len(taken) and taken[at][2] <= start:
            at += 1
        if at < len(taken) and taken[at][0] < end:
            continue
        span, before = text[start:end], text[max(start - CONTEXT, 0):start]
        digits, groups = sum(map(str.isdigit, span)), len(re.findall(r"[0-9]+", span))
        if kind == 3:
            shape = 1 if 9 <= digits <= 12 and groups >= 3 else -1 if digits < 7 or digits > 15 else 0
            gazetteer = 1 if span[0] in "0(" else -1 if re.match(r"(?:19|20)[0-9]{2}\b", span) else 0
        else:
            shape = 1 if "dot" in span.lower() or "." in span else -1
            gazetteer = 1 if re.search(r"(?:com|org|net|edu|de|fr|es)$", span) else 0
        context = 1 if FOR_WORDS.search(before) else -1 if AGAINST_WORDS.search(before) else 0
        features = (min(digits, 16) // 2, min(groups, 5), int("(" in span), int("-" in span), context)
        candidates.append(Candidate(start, kind, end, (shape, gazetteer, context), features))
    return candidates


def estimate_truth(votes: np.ndarray, counts: np.ndarray, steps: int = 100) -> np.ndarray:
    """The probability that each vote pattern marks personal data, by expectation maximisation.

    ``votes`` has one row for each pattern, ``counts`` how often it occurs.
    Labelers are independent given the truth; each has its own rates of
    voting for, against and abstaining.  One pseudo-observation of a labeler
    that is mostly right keeps rates away from 0 and tells the classes apart.
    """
    truth = 1 / (1 + np.exp(2.0 - 2.0 * votes.sum(axis=1)))
    prior = {1: np.array([4.0, 2.0, 1.0]), 0: np.array([1.0, 2.0, 4.0])}  # for, abstains, against
    for _ in range(steps):
        logs = []
        for side, share in ((1, truth), (0, 1 - truth)):
            weight = share * counts
            log = np.full(len(votes), np.log((weight.sum() + 1) / (counts.sum() + 2)))
            for labeler in votes.T:
                rates = np.array([weight[labeler == vote].sum() for vote in (1, 0, -1)]) + prior[side]
                log += np.log(rates / rates.sum())[1 - labeler]
            logs.append(log)
        new = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
        if abs(new - truth).max() < 1e-6:
            break
        truth = new
    return truth


def train_classifier(features: np.ndarray, truth: np.ndarray, counts: np.ndarray, steps: int = 300) -> np.ndarray:
    """Acceptance probability of each pattern by logistic regression on one-hot features, fitted to soft labels."""
    columns = [np.ones(len(features))]
    for feature in features.T:
        columns += [(feature == value).astype(float) for value in np.unique(feature)]
    design, share = np.column_stack(columns), counts / counts.sum()
    weights = np.zeros(design.shape[1])
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        weights += 1.0 * (design.T @ (share * (truth - guess)) - 1e-4 * weights)
    return 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))


def accepted_patterns(patterns: dict[str, int], least: float = 0.9) -> set[str]:
    """The patterns whose spans are added.  ``patterns`` counts them over the whole corpus."""
    if not patterns:
        return set()
    names = sorted(patterns)
    table = np.array([[int(x) for x in name.split()] for name in names])
    counts = np.array([patterns[n] for n in names], float)
    accepted = set()
    for kind in np.unique(table[:, 0]):
        rows = np.flatnonzero(table[:, 0] == kind)
        truth = estimate_truth(table[rows, 1:4], counts[rows])
        guess = train_classifier(table[rows, 4:], truth, counts[rows])
        accepted |= {names[row] for row, p in zip(rows, guess) if p >= least}
    return accepted


def _named(spans) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def personal_spans(docs: DataFrame, least: float = 0.9) -> DataFrame:
    """One row for each document with arrays ``strict`` and ``added`` of spans ``(start, kind, end)``.

    Offsets count code points, the end is exclusive, and ``kind`` indexes
    ``KINDS``.  Null and empty texts have no spans.  Repeated rows are treated
    alike; other columns are ignored.
    """
    span = "array<struct<start: int, kind: int, end: int>>"

    def make():
        def work(doc_id, text):
            strict = strict_spans(text or "")
            loose = loose_candidates(text or "", strict)
            yield (doc_id, [dict(zip(("start", "kind", "end"), s)) for s in strict],
                   [{"start": c.start, "kind": c.kind, "end": c.end} for c in loose], [c.pattern() for c in loose])

        return work

    found = stored(map_texts(docs, f"doc_id long, strict {span}, loose {span}, patterns array<string>", make), "personal-spans")
    counts = found.select(F.explode("patterns").alias("pattern")).groupBy("pattern").count().collect()
    accepted = sorted(accepted_patterns({r["pattern"]: r["count"] for r in counts}, least))
    wanted = F.array(*map(F.lit, accepted)) if accepted else F.array().cast("array<string>")
    pairs = F.filter(F.arrays_zip("loose", "patterns"), lambda x: F.array_contains(wanted, x["patterns"]))
    return found.select("doc_id", "strict", F.transform(pairs, lambda x: x["loose"]).alias("added"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every text of ``documents``.

    ``n_*`` and ``base_sha256`` cover the strict patterns, ``spans`` also the
    spans that the classifier added, and ``n_added`` counts those.
    """

    def digest(batches):
        for batch in batches:
            rows = []
            for doc_id, strict, added in zip(*(c.to_pylist() for c in batch.columns)):
                strict = [(s["start"], s["kind"], s["end"]) for s in strict]
                added = [(s["start"], s["kind"], s["end"]) for s in added]
                counts = [sum(s[1] == kind for s in strict) for kind in range(4)]
                rows.append((doc_id, *counts, hashlib.sha256(_named(strict).encode()).hexdigest(), _named(strict + added), len(added)))
            types = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 8, types)], names)

    names = ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "n_added"]
    return personal_spans(read_table(spark, folder, "documents")).mapInArrow(
        digest, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_added long")
