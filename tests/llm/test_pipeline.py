"""The corpus pipeline on made-up documents: every stage acts on what the one before it kept."""

import os
import random

import corpus_pipeline
from gridpanel.llm.common import read_table

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words=120):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(["ka", "lo", "mi", "ren", "tus", "vo", "shi"], k=draw.randint(2, 5))) for _ in range(words))


def test_each_stage_acts_on_what_is_left(spark, tmp_path):
    item, passage = prose(900, 60), "\n".join(prose(k, 15) for k in range(800, 806))
    texts = {k: prose(k) for k in range(20)}
    texts |= {20: "too short", 21: None, 22: texts[3], 23: texts[4].replace(texts[4].split()[50], "edited", 1),
              24: f"{prose(24)}\n{passage}", 25: f"{prose(25)}\n{passage}", 26: f"{prose(26, 60)} {item} {prose(27, 60)}"}
    folder = str(tmp_path)
    spark.createDataFrame([(k, t, None, "made up", len(t or "")) for k, t in texts.items()], DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs, left = read_table(spark, folder, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "pipeline-test")
        assert docs.schema.names == DOCS.replace(",", "").split()[::2]
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(texts) - set(left["quality rules"]) == {20, 21}
    assert left["line dedup"][24] == texts[24] and passage not in left["line dedup"][25] and left["line dedup"][25].startswith(prose(25))
    last = left["decontamination"]
    assert set(last) == {*range(20), 22, 24, 25} and last[22] == ""  # all lines of a whole copy are cut; one empty text stays

    pieces = corpus_pipeline.run(spark, folder).toPandas()
    assert set(pieces.doc_id) == set(last) and os.path.exists(f"{folder}/documents.parquet")
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 2048
    whole = pieces.groupby("doc_id").agg({"length": "sum", "doc_tokens": "first"})
    assert (whole.length == whole.doc_tokens).all()
