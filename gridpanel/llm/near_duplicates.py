"""Near-duplicate documents by an n-gram Jaccard join.

Texts are compared as sets of five-word runs; words are lower-cased and
stripped of punctuation.  Candidates come from a MinHash LSH forest: each of
several trees is a sorted trie of signature prefixes, held as one globally
sorted table split by range over the tasks.  A text looks at its neighbours in
every trie, longest common prefix first, and prefixes are shortened until a
pair at the similarity threshold shares one with the target probability.
Where a branch holds more texts than that, each also meets the branch's most
central text, so copies that resemble only their original stay linked to it.
Every candidate pair is then verified on the exact sets.  Texts that may still
be similar to one of another class are joined on their rarest runs: two similar
sets must share one of them, so no class stays in parts.  All links of a text
lie in its class and are counted there, one pair of blocks at a time.

Texts with equal words are collapsed before the join, so a group of copies
costs one row however large it is, and no step holds a group in one task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpanel.llm.common import hash_words, map_texts, ngram_hashes, normal_words, read_table, stored, word_hash_cache


@dataclass(frozen=True)
class Forest:
    """Parameters of the join.

    ``trees`` tries of ``depth`` levels; ``similarity`` is the least Jaccard
    similarity of a link; ``recall`` is the probability with which a pair at
    that similarity must share a prefix in some tree; ``width`` is the words
    in a run; ``neighbours`` is how many trie neighbours a text looks back at
    in each tree.  ``block_bytes`` of sets are compared with as many at once.
    """

    trees: int = 16
    depth: int = 8
    similarity: float = 0.8
    recall: float = 0.995
    width: int = 5
    neighbours: int = 3
    block_bytes: int = 2_000_000

    def needed(self, size: int) -> int:
        """How many runs the heads of two similar sets share, one of them with ``size`` runs."""
        return 1 + size // 10

    def head(self, runs: np.ndarray) -> np.ndarray:
        """The first of the sorted ``runs``, enough to hold ``needed`` of those that a similar set's head has too.

        One more is taken, as rounding may favour the other set by one.
        """
        return runs[:len(runs) - math.ceil(self.similarity * len(runs) - 1e-6) + self.needed(len(runs)) + 1]

    def shortest_prefix(self) -> int:
        """The longest prefix length that reaches the target recall."""
        for levels in range(self.depth, 0, -1):
            if 1 - (1 - self.similarity ** levels) ** self.trees >= self.recall:
                return levels
        return 1


def _signer(forest: Forest):
    """A function from run hashes to the packed signature: 16 bits for each tree and level."""
    size = forest.trees * forest.depth
    draw = np.random.default_rng(20240229)
    factor = draw.integers(0, 2 ** 31, size, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    offset = draw.integers(0, 2 ** 32, size, dtype=np.uint32)

    def sign(runs: np.ndarray) -> bytes:
        low = (runs >> np.uint64(32)).astype(np.uint32)
        least = np.full(size, 2 ** 32 - 1, np.uint32)
        for start in range(0, len(low), 512):
            block = low[start:start + 512, None] * factor
            block += offset
            np.minimum(least, block.min(axis=0), out=least)
        least = least ^ (least >> np.uint32(15))
        return ((least * np.uint32(0x2C1B3C6D)) >> np.uint32(16)).astype(">u2").tobytes()

    return sign


def text_key(words: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(words.tobytes()) - 2 ** 63


def signatures(docs: DataFrame, forest: Forest) -> DataFrame:
    """``doc_id``, ``words_key`` and ``text_key`` (equal for texts with equal words) and ``signature`` (null without words)."""

    def make():
        cache, sign = word_hash_cache(), _signer(forest)

        def work(doc_id, text):
            if doc_id is None or text is None:
                return
            words = hash_words(normal_words(text), cache)
            if len(words):
                yield doc_id, xxhash.xxh3_128_digest(words.tobytes()), text_key(words), sign(ngram_hashes(words, forest.width))
            else:
                yield doc_id, xxhash.xxh3_128_digest(b"no words " + text.encode()), None, None

        return work

    return map_texts(docs, "doc_id long, words_key binary, text_key long, signature binary", make)


def text_heads(docs: DataFrame, forest: Forest) -> DataFrame:
    """``run``, ``text_key`` and ``needed`` for every run in the head of every text."""
    names = ["run", "text_key", "needed"]

    def heads(batches):
        cache, found, size = word_hash_cache(), [], 0
        for batch in batches:
            for text in batch.column(0):
                words = hash_words(normal_words(text.as_py()), cache)
                if len(words):
                    runs = np.unique(ngram_hashes(words, forest.width))
                    first = forest.head(runs).view(np.int64)
                    found.append((first, np.full(len(first), text_key(words)), np.full(len(first), forest.needed(len(runs)), np.int32)))
                    size += len(first)
                if size >= 65_536:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names)
                    found, size = [], 0
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names)

    return (docs.where("doc_id is not null and text is not null").select("text")
            .mapInArrow(heads, "run long, text_key long, needed int"))


def shared_heads(docs: DataFrame, forest: Forest) -> DataFrame:
    """The rows of ``text_heads`` whose run another text's head has too, of texts that share as many as they need."""
    holders = Window.partitionBy("run")
    shared = stored(text_heads(docs, forest)
                    .select("*", F.min("text_key").over(holders).alias("low"), F.max("text_key").over(holders).alias("high"))
                    .where("low <> high").select("run", "text_key", "needed").distinct(), "near-heads")
    enough = shared.groupBy("text_key").agg(F.count(F.lit(1)).alias("n"), F.max("needed").alias("needed")).where("n >= needed")
    return shared.join(enough.select("text_key").hint("merge"), "text_key")


def _branches(texts: DataFrame, forest: Forest, levels: int) -> DataFrame:
    """``tree``, ``path`` and ``doc_id``: the first ``levels`` levels of each text's path in every tree."""
    return (texts.where("signature is not null")
            .select("doc_id", "signature", F.explode(F.sequence(F.lit(0), F.lit(forest.trees - 1))).alias("tree"))
            .select("tree", F.expr(f"substring(signature, tree * {2 * forest.depth} + 1, {2 * levels})").alias("path"), "doc_id"))


def trie_neighbours(texts: DataFrame, forest: Forest) -> DataFrame:
    """Candidate pairs ``(a, b)`` with ``a < b``: near neighbours in some tree that share a long enough prefix.

    The tries are one table sorted by (tree, path) and cut by range, with the
    document id as last sort key, so even a path shared by a third of all
    texts spreads over many tasks.
    """
    spark = texts.sparkSession
    levels, depth, look_back = forest.shortest_prefix(), forest.depth, forest.neighbours
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = _branches(texts, forest, depth).repartitionByRange(parts, "tree", "path", "doc_id").sortWithinPartitions("tree", "path", "doc_id")

    def scan(batches):
        tree, path, ids = np.empty(0, np.int64), np.empty((0, depth), np.uint16), np.empty(0, np.int64)
        for batch in batches:
            seen = len(ids)
            tree = np.concatenate([tree, batch.column(0).to_numpy(zero_copy_only=False)])
            path = np.concatenate([path, np.frombuffer(b"".join(batch.column(1).to_pylist()), ">u2").reshape(-1, depth)])
            ids = np.concatenate([ids, batch.column(2).to_numpy(zero_copy_only=False)])
            found = []
            for back in range(1, look_back + 1):
                first = max(seen - back, 0)
                one, two = slice(first, len(ids) - back), slice(first + back, len(ids))
                match = (tree[one] == tree[two]) & (path[one, :levels] == path[two, :levels]).all(axis=1)
                found.append(np.stack([ids[one][match], ids[two][match]]))
            pairs = np.unique(np.sort(np.concatenate(found, axis=1), axis=0), axis=1)
            pairs = pairs[:, pairs[0] != pairs[1]]
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])
            tree, path, ids = tree[-look_back:], path[-look_back:], ids[-look_back:]

    return ordered.mapInArrow(scan, "a long, b long")


def crowded_branches(texts: DataFrame, forest: Forest) -> DataFrame:
    """``tree``, ``path``, ``doc_id`` and ``size`` of branches that hold more texts than look back at each other."""
    branch = ["tree", "path"]
    leaves = _branches(texts, forest, forest.shortest_prefix())
    crowded = leaves.groupBy(branch).agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > forest.neighbours + 1)
    return stored(leaves.join(crowded, branch), "near-branches")


def central_pairs(members: DataFrame) -> DataFrame:
    """Candidate pairs ``(a, b)`` with ``a < b`` of every text in a crowded branch and the branch's most central text.

    Edited copies may resemble their original alone and stand far from it in
    a crowded branch.  The original shares a branch with most copies in every
    tree, a copy only in some, so the text whose branches hold the most texts
    is taken as the centre.
    """
    branch = ["tree", "path"]
    weights = members.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    centres = (members.join(weights, "doc_id").groupBy(branch)
               .agg(F.max(F.struct("weight", "doc_id")).getField("doc_id").alias("centre")))
    return (members.join(centres, branch).where("doc_id <> centre")
            .select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")))


def _single_runs(sets: DataFrame) -> DataFrame:
    """``doc_id``, ``label``, ``size`` of the set and ``run``: one row for each run of each text."""

    def split(batches):
        for batch in batches:
            for doc_id, label, runs in zip(*(batch.column(k) for k in range(3))):
                runs = np.frombuffer(runs.as_py(), np.int64)
                for start in range(0, len(runs), 65_536):
                    part = runs[start:start + 65_536]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(part), value)) for value in (doc_id.as_py(), label.as_py(), len(runs))] + [pa.array(part)],
                        ["doc_id", "label", "size", "run"])

    return sets.select("doc_id", "label", "runs").mapInArrow(split, "doc_id long, label long, size long, run long")


def near_other_classes(heads: DataFrame) -> DataFrame:
    """``doc_id`` and ``label`` of texts whose heads share as many runs as they need with texts of other classes."""
    between = heads.groupBy("run").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
    return (heads.join(between.select("run").hint("merge"), "run").groupBy("doc_id", "label")
            .agg(F.count(F.lit(1)).alias("n"), F.max("needed").alias("needed")).where("n >= needed").select("doc_id", "label"))


def pairs_between_classes(sets: DataFrame, texts: DataFrame, forest: Forest) -> DataFrame:
    """Candidate pairs ``(a, b)`` with ``a < b`` of ``texts`` that are in different classes so far.

    All sets are put in one order: runs that only one class has, then the
    others from rare to common.  Two sets at the threshold share so many runs
    that they must share one among the first of each, so no similar pair is
    left out, while wording common to a whole template is not reached.
    From the first run that both have, each must have as many ``left`` as
    the two sets need to share.
    """
    least = forest.similarity
    runs = stored(_single_runs(sets.join(texts.hint("merge"), "doc_id")), "near-runs")
    between = (runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"), F.min("label").alias("low"), F.max("label").alias("high"))
               .where("low <> high").select("run", "n"))
    first = (runs.join(between.hint("merge"), "run").groupBy("doc_id", "label", "size")
             .agg(F.sort_array(F.collect_list(F.struct("n", "run"))).alias("shared"))
             .select("doc_id", "label", "size", F.posexplode("shared").alias("at", "one"), F.size("shared").alias("n_shared"))
             .withColumn("place", F.col("size") - F.col("n_shared") + F.col("at"))
             .where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * least - 1e-6))
             .select(F.col("one.run").alias("run"), "doc_id", "label", "size", (F.col("size") - F.col("place")).alias("left")))
    first = stored(first, "near-first-runs")
    # Pairs inside the largest class of a run are not needed, so only the other texts meet all.
    largest = (first.groupBy("run", "label").agg(F.count(F.lit(1)).alias("n")).groupBy("run")
               .agg(F.max(F.struct("n", "label")).getField("label").alias("largest"), F.count(F.lit(1)).alias("classes"))
               .where("classes > 1").select("run", "largest"))
    others = first.join(largest.hint("merge"), "run").where("label <> largest").alias("x")
    return (others.join(first.alias("y").hint("merge"), "run")
            .where("x.label <> y.label")
            .where(F.least("x.left", "y.left") >= (F.col("x.size") + F.col("y.size")) * (least / (1 + least)) - 1e-6)
            .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct())


def run_sets(docs: DataFrame, members: DataFrame, forest: Forest) -> DataFrame:
    """``doc_id`` and the sorted distinct ``runs`` of every one of ``members``.

    These grow with the corpus, so they are merged with the texts by a
    shuffle at every size and never broadcast.
    """

    def make():
        cache = word_hash_cache()

        def work(doc_id, text):
            runs = np.unique(ngram_hashes(hash_words(normal_words(text), cache), forest.width))
            yield doc_id, runs.tobytes()

        return work

    return stored(map_texts(docs.select("doc_id", "text").where("text is not null").join(members.hint("merge"), "doc_id", "left_semi"),
                            "doc_id long, runs binary", make).dropDuplicates(["doc_id"]), "near-sets")


def verified_links(sets: DataFrame, pairs: DataFrame, forest: Forest) -> DataFrame:
    """The pairs whose exact Jaccard similarity reaches the threshold, with it."""
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("runs").alias("runs_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("runs").alias("runs_b")), "b")
            .select("a", "b", "runs_a", "runs_b"))
    least = forest.similarity

    def verify(batches):
        for batch in batches:
            similarity = np.zeros(batch.num_rows)
            for row, (one, two) in enumerate(zip(batch.column(2), batch.column(3))):
                one, two = np.frombuffer(one.as_py(), np.uint64), np.frombuffer(two.as_py(), np.uint64)
                shared = len(np.intersect1d(one, two, assume_unique=True))
                similarity[row] = shared / (len(one) + len(two) - shared)
            keep = pa.array(similarity >= least)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(keep), batch.column(1).filter(keep), pa.array(similarity).filter(keep)],
                ["a", "b", "similarity"])

    return both.mapInArrow(verify, "a long, b long, similarity double")


def linked_classes(links: DataFrame) -> DataFrame:
    """Connected components of ``links(a, b)``: every node with its smallest reachable node.

    Nodes take the smallest label around them and then the label of that
    label, until nothing changes; each step is stored, so none depends on
    the ones before.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).toDF("node", "other"), "near-edges")
    labels = stored(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("label")), "near-labels")
    while True:
        around = (edges.join(labels.select(F.col("node").alias("other"), F.col("label").alias("near")), "other")
                  .groupBy("node").agg(F.min("near").alias("near")))
        step = labels.join(around, "node").select("node", "label", F.least("label", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("label").alias("far"))
        moved = stored(step.join(jump, "next").select("node", F.col("label").alias("old"), F.col("far").alias("label")),
                       "near-labels")
        labels = moved.select("node", "label")
        if moved.where("old <> label").isEmpty():
            return labels


def shared_runs(sets: list[np.ndarray]) -> np.ndarray:
    """How many runs every two of ``sets`` share: a symmetric matrix, without its diagonal.

    Runs that many sets hold are counted by a matrix product, the others pair by pair.
    """
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, run, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(run, kind="stable")
    order = order[held[run[order]] > 1]
    run, owner = run[order], owner[order]
    common = held[run] * 16 >= n
    shared = np.zeros((n, n), np.float32)
    column, holder = np.unique(run[common], return_inverse=True)[1], owner[common]
    for start in range(0, int(column.max(initial=-1)) + 1, 4096):
        part = slice(*np.searchsorted(column, [start, start + 4096]))
        holds = np.zeros((n, min(4096, int(column[-1]) + 1 - start)), np.float32)
        holds[holder[part], column[part] - start] = 1
        shared += holds @ holds.T
    run, owner = run[~common], owner[~common]
    first, step = np.arange(len(run)), 1
    while len(first := first[first + step < len(run)]) and len(first := first[run[first] == run[first + step]]):
        np.add.at(shared, (owner[first], owner[first + step]), 1)
        np.add.at(shared, (owner[first + step], owner[first]), 1)
        step += 1
    np.fill_diagonal(shared, 0)
    return shared


def link_counts(sets: DataFrame, labels: DataFrame, forest: Forest) -> DataFrame:
    """``node`` and ``n_links``: how many texts of its class each text is similar to.

    A class is dealt into blocks by a hash of its texts, and every two blocks
    meet in a group of their own.  So memory does not grow with the class, and
    a large one is spread over many tasks.
    """
    labels = labels.withColumnRenamed("node", "doc_id")
    weight = F.greatest(F.length("runs"), F.lit(forest.block_bytes // 1000))
    blocks = (sets.select("doc_id", weight.alias("weight")).join(labels.hint("merge"), "doc_id").groupBy("label")
              .agg(F.ceil(F.sum("weight") / forest.block_bytes).cast("int").alias("blocks")))
    places = labels.join(blocks.hint("merge"), "label").withColumn("block", F.expr("cast(pmod(xxhash64(doc_id), blocks) as int)"))
    meeting = (sets.join(places.hint("merge"), "doc_id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("label", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "doc_id", "runs"))
    least = forest.similarity

    def count(group: pa.Table) -> pa.Table:
        runs = [np.frombuffer(one.as_py(), np.uint64) for one in group.column("runs")]
        sizes, block = np.array([len(one) for one in runs]), group.column("block").to_numpy()
        shared = shared_runs(runs).astype(np.float64)
        similar = shared / (sizes[:, None] + sizes - shared) >= least
        np.fill_diagonal(similar, False)
        if group.column("low")[0] != group.column("high")[0]:
            similar &= block[:, None] != block
        return pa.table({"node": group.column("doc_id"), "n_links": similar.sum(axis=1)})

    return (meeting.groupBy("label", "low", "high").applyInArrow(count, "node long, n_links long")
            .groupBy("node").agg(F.sum("n_links").alias("n_links")))


def near_duplicate_classes(docs: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """One row for each document with its class of near duplicates.

    ``class_id`` is the smallest ``doc_id`` of the class, ``n_links`` the
    number of all other texts that the document's text is similar to, and ``n_copies`` the number of documents with exactly its words.

    Texts of fewer than five words count as one run.  Texts without words are
    copies when equal.  A null text is alone in its class.  Rows without
    ``doc_id`` are returned with a null class.  Rows that repeat a
    ``doc_id`` should carry the same text; other columns are ignored.
    """
    signed = stored(signatures(docs, forest), "near-signatures")
    texts = stored(signed.groupBy("words_key").agg(F.min("doc_id").alias("text_id"), F.count(F.lit(1)).alias("n_copies")),
                   "near-texts")
    distinct_texts = stored(signed.join(texts.select("words_key", F.col("text_id").alias("doc_id")), ["words_key", "doc_id"])
                            .select("doc_id", "text_key", "signature").dropDuplicates(["doc_id"]), "near-distinct")
    heads = stored(shared_heads(docs, forest).join(distinct_texts.select("text_key", "doc_id").hint("merge"), "text_key")
                   .select("doc_id", "run", "needed"), "near-heads")
    sets = run_sets(docs, heads.select("doc_id").distinct(), forest)
    members = crowded_branches(distinct_texts, forest)
    pairs = trie_neighbours(distinct_texts, forest).union(central_pairs(members)).distinct()
    links = stored(verified_links(sets, pairs, forest), "near-links")
    labels = linked_classes(links)
    placed = heads.join(labels.withColumnRenamed("node", "doc_id").hint("merge"), "doc_id", "left")
    apart = stored(near_other_classes(placed.withColumn("label", F.coalesce("label", "doc_id"))), "near-apart")
    more = stored(verified_links(sets, pairs_between_classes(sets, apart, forest), forest), "near-links")
    if not more.isEmpty():
        labels = linked_classes(links.union(more))
    degree = link_counts(sets, labels, forest)
    classes = (texts.join(labels.join(degree, "node").withColumnRenamed("node", "text_id"), "text_id", "left")
               .select("words_key", F.coalesce("label", "text_id").alias("class_id"),
                       F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies"))
    found = signed.join(classes, "words_key").select("doc_id", "class_id", "n_links", "n_copies")
    rest = (docs.where("doc_id is null or text is null")
            .select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"),
                    F.lit(1).cast("long").alias("n_copies")))
    return found.union(rest)


def keep_one_of_each_class(docs: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """``docs`` with one document, that of the smallest ``doc_id``, left of each class.

    Rows without ``doc_id`` stay.  Rows that repeat a ``doc_id`` leave one.
    """
    first = near_duplicate_classes(docs, forest).where("doc_id = class_id").select("doc_id")
    kept = docs.where("doc_id is not null").join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select(docs.columns).union(docs.where("doc_id is null"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of ``documents``."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))
