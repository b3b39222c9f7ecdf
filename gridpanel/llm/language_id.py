"""Language identification with multinomial naive Bayes over hashed character n-grams.

Two- and three-letter runs of the lower-cased text are hashed into a fixed
number of buckets.  The model is one matrix of log probabilities, buckets by
languages, which every task receives; a text is scored by summing the matrix
rows of its runs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.llm.common import map_texts, read_table

BUCKET_BITS = 15
UNDETERMINED = "und"
SPACE = 32


@dataclass(frozen=True)
class LanguageModel:
    """``weights[bucket, language]`` are log probabilities, ``prior[language]`` log shares of the training texts."""

    languages: list[str]
    weights: np.ndarray
    prior: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is no letter."""
    table = np.full(0x110000, SPACE, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def run_buckets(text: str, piece: int = 1 << 18):
    """Buckets of all two- and three-letter runs, in pieces of bounded size; nothing for a text without letters."""
    table, shift = _letters(), np.uint32(32 - BUCKET_BITS)
    for start in range(0, len(text), piece):
        part = text[max(start - 2, 0):start + piece]
        codes = table[np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)]
        if (codes == SPACE).all():
            continue
        codes = np.concatenate([[np.uint32(SPACE)], codes, [np.uint32(SPACE)]]).astype(np.uint32)
        two = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA6B)
        three = two[:-1] * np.uint32(0xC2B2AE35) + codes[2:] * np.uint32(0x27D4EB2F)
        yield (two * np.uint32(0x2C1B3C6D)) >> shift
        yield ((three ^ three >> np.uint32(15)) * np.uint32(0x2C1B3C6D)) >> shift


def fit_languages(labelled: DataFrame, texts_per_language: int = 5000, smoothing: float = 0.5) -> LanguageModel:
    """Fit the model on ``labelled`` (``doc_id``, ``text``, ``lang``).

    About ``texts_per_language`` whole texts of each language are drawn by a
    hash of ``doc_id``, which bounds the training work; rarer languages use
    all their texts.  Rows with a null text or language are ignored.  What
    reaches the driver is at most one count for each bucket and language.
    """
    usable = labelled.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros(0))
    share = F.element_at(F.create_map(*[F.lit(x) for lang in languages
                                        for x in (lang, min(1.0, texts_per_language / sizes[lang]))]), F.col("lang"))
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches):
        import pyarrow as pa

        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                total = totals.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))
                for buckets in run_buckets(text.as_py()):
                    total += np.bincount(buckets, minlength=1 << BUCKET_BITS)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used), pa.array(total[used])],
                                             ["lang", "bucket", "n"])

    table = (sample.select("lang", "text").mapInArrow(count, "lang string, bucket long, n long")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.full((1 << BUCKET_BITS, len(languages)), smoothing)
    column = {lang: k for k, lang in enumerate(languages)}
    counts[table["bucket"].to_numpy(int), table["lang"].map(column).to_numpy(int)] += table["n"].to_numpy(float)
    prior = np.log(np.array([sizes[lang] for lang in languages], float) / sum(sizes.values()))
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32), prior)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the posterior probability) for every row.

    Null texts, texts without a letter, and all texts if the model knows no
    language get ``und`` and 0.  Repeated rows are scored alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        known = shared.value

        def work(doc_id, text):
            total, found = known.prior.astype(float), False
            for buckets in run_buckets(text or ""):
                total, found = total + known.weights[buckets].sum(axis=0, dtype=np.float64), True
            if not found or not known.languages:
                yield doc_id, UNDETERMINED, 0.0
                return
            best = int(total.argmax())
            yield doc_id, known.languages[best], float(1 / np.exp(total - total[best]).sum())

        return work

    return map_texts(docs, "doc_id long, lang_pred string, score double", make)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text of ``documents``.

    A fifth of the documents, chosen by a checksum of their id, is held out of
    training so that accuracy can be measured on it.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
