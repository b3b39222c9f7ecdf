"""Packing of documents into training sequences with lexical retrieval.

Documents are tokenised and dealt over shards of similar size.  A shard is an
inverted index with BM25 weights.  The longest unused document seeds a
sequence, the index returns its unused neighbours, and they fill the window
from the most similar one on.  A neighbour that no longer fits is cut there,
and its rest stays in the index as an unused document, so only the last
sequence of a shard has padding.
"""

from __future__ import annotations

import os
import zlib
from array import array
from dataclasses import dataclass
from functools import lru_cache
from unicodedata import is_normalized, normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.llm.common import BoundedCache, map_texts, read_table

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "seed_doc_id long")
#: What the tokenizer treats as a unit before it merges letters.
UNITS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


@dataclass(frozen=True)
class PackRules:
    """``window`` tokens in a sequence; ``end_id`` closes every document; ``shard_tokens`` is the size at
    which shards are aimed; ``query_terms`` rarest terms of a seed make its query; ``k1`` and ``b`` are
    BM25's constants."""

    window: int = 2048
    end_id: int = 1
    shard_tokens: int = 4_000_000
    query_terms: int = 24
    k1: float = 1.2
    b: float = 0.75


class UnitTokenizer:
    """Token ids of whole texts, with the ids of every word remembered.

    The tokenizer never merges across a space or a unit, so a text's ids are
    those of its words, and a word's those of its units.  Only new units are
    merged.  Words with characters that normalisation may change are tokenised
    as they are, and so are texts with capitals whose lower case depends on
    context or with marks that are not joined to their letters.  ``limit`` bounds the words that are remembered.
    """

    PLAIN = regex.compile(r"[\p{Ll}\p{Nd}\p{P}\p{Sm}\p{Sc}]*+")

    def __init__(self, path: str, limit: int = 600_000):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        shown = {ord(letter) for letter in ByteLevel.alphabet()}
        #: Bytes without a printable character of their own have the letters from 256 on, in order.
        self.letters = dict(zip(sorted(set(range(256)) - shown), sorted(shown - set(range(256)))))
        self.words = BoundedCache(self._word, limit)
        self.units = BoundedCache(self._unit, 2 * limit)  # the costly part, so they are kept longer

    def _direct(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _unit(self, unit: str) -> bytes:
        """Only the merges run, on the byte-level form in which the vocabulary is written."""
        form = unit if unit.isascii() else normalize("NFC", unit).encode().decode("latin-1").translate(self.letters)
        return array("I", [token.id for token in self.merge(form)]).tobytes()

    def _word(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            return self.units[word]
        if self.PLAIN.fullmatch(word):
            return b"".join(map(self.units.__getitem__, UNITS.findall(word)))
        return self._direct(word)

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids, without special tokens."""
        if "\u03a3" in text or "\u0130" in text or any(s in text for s in self.special):
            return self._direct(text)
        lowered = text.lower()
        if not is_normalized("NFC", lowered):  # a small letter may join a mark that its capital leaves alone
            return self._direct(text)
        return b"".join(map(self.words.__getitem__, lowered.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def worker_tokenizer(path: str) -> UnitTokenizer:
    """One tokenizer for all tasks of a Python worker, so that a word met in one task is known in the next."""
    return UnitTokenizer(path)


def document_tokens(docs: DataFrame, tokenizer_path: str, rules: PackRules) -> DataFrame:
    """``doc_id`` and ``ids``, the packed token ids of each text with the closing id; a null text has only that."""

    def make():
        tokenizer, end = worker_tokenizer(tokenizer_path), np.array([rules.end_id], "<u4").tobytes()
        return lambda doc_id, text: ((doc_id, tokenizer.encode(text or "") + end),)

    return map_texts(docs, "doc_id long, ids binary", make)


class ShardIndex:
    """A BM25 inverted index over the token lists of one shard."""

    def __init__(self, tokens: list[np.ndarray], rules: PackRules):
        self.rules = rules
        lengths = np.array([len(t) for t in tokens])
        pairs = np.concatenate([t.astype(np.int64) for t in tokens]) * len(tokens) + np.repeat(np.arange(len(tokens)), lengths)
        pairs, times = np.unique(pairs, return_counts=True)
        self.terms, self.docs = np.divmod(pairs, len(tokens))
        self.starts = np.searchsorted(self.terms, np.arange(int(self.terms[-1]) + 2))
        df = np.diff(self.starts)
        self.idf = np.log1p((len(tokens) - df + 0.5) / (df + 0.5))
        norm = rules.k1 * (1 - rules.b + rules.b * lengths / lengths.mean())
        self.weights = self.idf[self.terms] * times * (rules.k1 + 1) / (times + norm[self.docs])
        self.df, self.size = df, len(tokens)

    def neighbours(self, tokens: np.ndarray, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share a query term, most similar first."""
        terms = np.unique(tokens)
        terms = terms[self.df[terms] > 1]
        terms = terms[np.argsort(self.df[terms], kind="stable")[:self.rules.query_terms]]
        score = np.zeros(self.size)
        for term in terms:
            part = slice(self.starts[term], self.starts[term + 1])
            score[self.docs[part]] += self.weights[part]
        found = np.flatnonzero((score > 0) & unused)
        return found[np.argsort(-score[found], kind="stable")]


def pack_shard(ids: list[int | None], tokens: list[np.ndarray], rules: PackRules):
    """Yield ``(document, start, end, sequence, offset, seed)``; the first and last are positions in ``ids``.

    Whole windows of long documents are sequences of their own; what is left
    of every document takes part in the retrieval.
    """
    window, sequence = rules.window, 0
    begin = np.zeros(len(tokens), np.int64)
    left = np.array([len(t) for t in tokens])
    for doc in range(len(tokens)):
        while left[doc] >= window:
            yield doc, begin[doc], begin[doc] + window, sequence, 0, doc
            begin[doc], left[doc], sequence = begin[doc] + window, left[doc] - window, sequence + 1
    index, unused = ShardIndex(tokens, rules), left > 0
    order = np.argsort(-left, kind="stable")
    next_seed = 0
    while True:
        while next_seed < len(order) and not unused[order[next_seed]]:
            next_seed += 1
        if next_seed == len(order):
            return
        seed, offset = order[next_seed], 0
        queue = [seed]
        unused[seed] = False
        near = index.neighbours(tokens[seed][begin[seed]:], unused)
        fill = np.cumsum(left[near])
        near = near[:int(np.searchsorted(fill, window - left[seed])) + 1]
        queue.extend(near.tolist())
        room = window - int(left[queue].sum())
        after = next_seed
        while room > 0 and after < len(order):  # too few neighbours: go on with the next longest documents
            doc = order[after]
            if unused[doc] and doc not in queue:
                queue.append(doc)
                room -= int(left[doc])
            after += 1
        for doc in queue:
            take = min(int(left[doc]), window - offset)
            if take == 0:
                unused[doc] = True
                continue
            yield doc, begin[doc], begin[doc] + take, sequence, offset, seed
            begin[doc], left[doc], offset = begin[doc] + take, left[doc] - take, offset + take
            unused[doc] = left[doc] > 0
        if unused[seed]:
            raise AssertionError("a seed always fits")
        sequence += 1


def pack_documents(docs: DataFrame, tokenizer_path: str, rules: PackRules = PackRules()) -> DataFrame:
    """Pieces of documents with their place in a sequence.

    Every token id of every document, and the closing id, lies in exactly one
    piece.  Null and empty texts have the closing id alone.  Repeated rows are
    packed as often as they occur, each as a document of its own; rows without
    ``doc_id`` are packed too.  ``seed_doc_id`` names the document whose
    neighbours fill the sequence.

    Rows are dealt to shards by a hash of their content, so no source or key
    can crowd one.  A shard is packed as soon as it reaches ``shard_tokens``,
    which bounds a task's memory whatever the size of its partition.
    """
    tokens = document_tokens(docs, tokenizer_path, rules)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = tokens.repartition(parts, F.xxhash64("doc_id", "ids"))

    def pack(batches):
        from pyspark import TaskContext

        worker_tokenizer.cache_clear()  # all texts are tokenised by now, and the worker lives on with what it keeps
        sequence = TaskContext.get().partitionId() << 40
        ids, held, size = [], [], 0
        for batch in batches:
            for doc_id, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                held.append(np.frombuffer(packed.as_py(), "<u4"))
                size += len(held[-1])
                if size >= rules.shard_tokens:
                    table, sequence = shard(ids, held, sequence)
                    yield table
                    ids, held, size = [], [], 0
        if ids:
            yield shard(ids, held, sequence)[0]

    def shard(ids, held, first):
        rows = [(ids[doc], int(start), int(end - start), zlib.crc32(held[doc][start:end].tobytes()), len(held[doc]),
                 first + sequence, offset, ids[seed])
                for doc, start, end, sequence, offset, seed in pack_shard(ids, held, rules)]
        names = [part.split()[0] for part in PIECES.split(", ")]
        return (pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names),
                max(r[5] for r in rows) + 1)

    return dealt.mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` packed into windows of 2048 tokens; the tokenizer lies in the folder ``TOKENIZER_DIR``."""
    return pack_documents(read_table(spark, folder, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
