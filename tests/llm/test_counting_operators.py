"""Phrase mining, the class language model and tokenizer alignment against plain brute force on small made-up rows."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from gridpanel.llm import phrase_mining
from gridpanel.llm.class_language_model import ClassRules, fit_class_model, score_texts
from gridpanel.llm.phrase_mining import PhraseRules, PhraseTrie, cohesion, merge_runs, mine_phrases
from gridpanel.llm.tokenizer_alignment import UnitAligner, tokenizer_alignment

DOCS = "doc_id long, text string, lang string, words int"
ODD = [None, "", " ", "\n", "A a a a", "a\tb  c;a b c", "Ünï çode. ünï çode", "x" * 5000, "_ ▁ .,;:!?"]


def rows_of(texts, lang=lambda k: ["en", "de", None][k % 3]):
    return [(k, text, lang(k), k) for k, text in enumerate(texts)]


def babble(seed, words, vocabulary="the of and a to in that is on be with by as it was for".split()):
    draw = random.Random(seed)
    return " ".join(draw.choice(vocabulary) + draw.choice(["", "", "", ",", ".", "\n"]) for _ in range(words))


def plain_phrases(rows, rules):
    """The mined phrases by plain counting."""
    counts, totals = {}, Counter()
    for _, text, lang, _ in rows:
        seen = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                seen.update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    found = []
    for lang, seen in counts.items():
        scored = []
        for phrase, a in seen.items():
            if len(phrase) == 1 or a < rules.least:
                continue
            if len(phrase) == 2 and any(100 * n >= rules.covering * a and n >= rules.least
                                        for longer, n in seen.items() if len(longer) == 3 and phrase in (longer[:2], longer[1:])):
                continue
            cut = min((10**6 * a * a // (seen[phrase[:k]] * seen[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-cut[0], -a, " ".join(phrase).encode(), seen[phrase[:cut[1]]], seen[phrase[cut[1]:]]))
        found += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:rules.best], 1)]
    return sorted(found)


def test_phrases_equal_plain_counting(spark):
    rows = rows_of([*ODD, *(babble(k, 150) for k in range(60)), *[babble(1, 150)] * 5])
    rules = PhraseRules(least=6, best=40, burst=20)
    got = mine_phrases(spark.createDataFrame(rows, DOCS), rules).collect()
    assert sorted(map(tuple, got)) == plain_phrases(rows, rules)


def test_a_trie_that_bursts_and_spills_counts_exactly(monkeypatch):
    monkeypatch.setattr(phrase_mining, "BLOCK", 50)
    texts = [babble(k, 400) for k in range(8)]
    trie = PhraseTrie(7, PhraseRules(burst=5, held=60))
    runs = [run for text in texts for run in trie.add("en", text)]
    spilled = len(runs)
    if trie.waiting:
        trie.count_waiting()
    runs += trie.spill()
    assert spilled and trie.held == 0
    found = {}
    for branch in range(7):
        held = [run[2:] for run in runs if run[0] == branch]
        for phrase, n in merge_runs(held, 1)[1] if held else []:
            assert tuple(phrase) not in found
            found[tuple(phrase)] = n
    wanted = Counter()
    for text in texts:
        for piece in re.split("[.,\n]", text):
            words = piece.split()
            for size in (1, 2, 3):
                wanted.update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    assert found == wanted


def test_cohesion_is_exact_beyond_64_bits(spark):
    rows = [(a, a + k, a + 3 * k) for a, k in [(10, 0), (7 * 10**14, 12345), (999_999_999_999_999 - 30, 10), (10**12 + 1, 10**13)]]
    got = spark.createDataFrame(rows, "a long, l long, r long").select(cohesion("a", "l", "r")).collect()
    assert [row[0] for row in got] == [10**6 * a * a // (left * right) for a, left, right in rows]


def test_class_model_counts_exactly_and_predicts_held_out_texts(spark):
    draw = random.Random(2)
    nouns, verbs = [f"noun{k}" for k in range(30)], [f"verb{k}" for k in range(30)]
    texts = [" ".join(draw.choice(nouns if k % 2 else verbs) for k in range(draw.randint(5, 40))) for _ in range(300)]
    train = spark.createDataFrame(rows_of(texts[:250] + ODD), DOCS)
    tested = [*texts[250:], *ODD, "Noun1 unseen VERB2", texts[0], texts[0]]
    seen = Counter(w for t in texts[:250] + ODD for w in [*re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), ""])
    total, different = sum(seen.values()), len(seen)
    for rules in (ClassRules(classes=6), ClassRules(classes=6, common_share=0.02, own_share=0.02)):  # the latter joins most words
        model = fit_class_model(train, rules)
        got = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows_of(tested), DOCS), model).collect()}
        for k, text in enumerate(tested):
            words = [*re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), ""]
            assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(words), sum(w in seen for w in words), total)
            assert got[k].base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (total + different + 1)) for w in words))
            assert got[k].score < 0 and got[k].perplexity == pytest.approx(10 ** (-got[k].score / len(words)))
        assert np.allclose((10 ** model.step).sum(1), 1)  # what can follow a class adds up to one
    model = fit_class_model(train, ClassRules(classes=6))
    held_out = score_texts(spark.createDataFrame(rows_of(texts[250:]), DOCS), model).collect()
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) + 50
    kinds = {word: model.class_of[k] for word, k in model.units.common.items()}
    assert not {kinds[w.encode()] for w in nouns} & {kinds[w.encode()] for w in verbs}


def test_class_model_without_training_texts(spark):
    docs = spark.createDataFrame(rows_of(["a b", None]), DOCS)
    got = score_texts(docs, fit_class_model(docs.where("false"), ClassRules(classes=4))).collect()
    assert [(r.n_known, r.train_tokens) for r in got] == [(0, 0)] * 2 and all(r.base_score == 0 and r.score < 0 for r in got)


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(aligner, text):
    """Token ids of whole texts, cut into groups and linked by comparing every pair of byte ranges."""
    a_ids = aligner.a.encode(" " + (text or ""), add_special_tokens=False).ids
    b_ids = aligner.b.encode(text or "")
    spelt = [[aligner.a_bytes[i] for i in a_ids], [aligner.b_bytes[i] for i in b_ids]]
    if not text or any(b"".join(s) != b" " + text.encode() for s in spelt):
        return None
    a_ends, b_ends = (np.cumsum([len(t) for t in s]).tolist() for s in spelt)
    links = [(a, b) for a, a_end, x in zip(a_ids, a_ends, spelt[0]) for b, b_end, y in zip(b_ids, b_ends, spelt[1])
             if max(a_end - len(x), b_end - len(y)) < min(a_end, b_end)]
    groups, start = [], 0
    for end in sorted(set(a_ends) & set(b_ends)):
        groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if start < e <= end)
                               for ids, ends in ((a_ids, a_ends), (b_ids, b_ends))))
        start = end
    return len(a_ids), len(b_ids), groups, links


def test_units_align_like_whole_texts(files):
    aligner, draw = UnitAligner(*files, limit=200), random.Random(1)
    letters = list("a b\n\t\r é漢😀'1.; 　\x1c\x85") + ["▁", "<0x41>", "<s>", "<|endoftext|>", "the ", "ing", "  "]
    for text in ODD[:7] + ["".join(draw.choices(letters, k=draw.randint(1, 30))) for _ in range(1500)]:
        wanted, got = plain_alignment(aligner, text), aligner.align(text)
        assert (wanted is None) == (got is None)
        if got:
            assert got[:2] == wanted[:2] and got[3] == ";".join(wanted[2]) and got[2] == len(wanted[2])
            pairs = [divmod(int(p), aligner.size_b) for p in np.frombuffer(got[4], "<i8")]
            assert sorted(pairs) == sorted(wanted[3])


def test_plain_units_are_merged_without_the_whole_tokenizer(files):
    aligner, draw = UnitAligner(*files), random.Random(3)
    letters = list("abcstrevmld'  019.,;!?-_$<>ßéÀŁǅɏ×÷")
    units = {" " * draw.randint(0, 1) + "".join(draw.choices(letters, k=draw.randint(1, 12))).replace(" ", "") for _ in range(5000)}
    whole = {unit: aligner.a.encode(unit, add_special_tokens=False).ids for unit in units | {" we'll", "'s", " 's", "it's4th"}}
    aligner.a = None  # the costly way, left to units with other characters
    plain = [unit for unit in whole if unit.strip() and not set(unit) & set("×÷")]
    assert len(plain) > 1000 and all(aligner.a_ids(unit) == whole[unit] for unit in plain)


@pytest.mark.parametrize("common_share", [2e-6, 0.01, 1.0])
def test_link_counts_equal_brute_force(spark, files, common_share):
    texts = [*ODD, *(babble(k, 30) for k in range(25)), babble(3, 30), "straße über größe", "x ▁ y"]
    docs = spark.createDataFrame(rows_of(texts), DOCS)
    got = {r.doc_id: r for r in tokenizer_alignment(docs, *files, common_share=common_share).collect()}
    aligner = UnitAligner(*files)
    plain = [plain_alignment(aligner, text) for text in texts]
    counts = Counter(pair for p in plain if p for pair in set(p[3]))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    assert len(got) == len(texts)
    for k, p in enumerate(plain):
        row = got[k]
        if p is None:
            assert tuple(row)[1:] == (0, 0, 0, 0, 0, 0, "")
            continue
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (p[0], p[1], len(p[2]), len(p[3]))
        assert row.n_best == sum(counts[pair] == best[pair[0]] for pair in p[3])
        assert row.count_sum == sum(counts[pair] for pair in p[3])
        assert row.groups_sha256 == hashlib.sha256(";".join(p[2]).encode()).hexdigest()


def test_empty_tables_give_no_rows(spark, files):
    none = spark.createDataFrame([], DOCS)
    assert mine_phrases(none).count() == 0
    assert tokenizer_alignment(none, *files).count() == 0
    assert score_texts(none, fit_class_model(none, ClassRules(classes=4))).count() == 0
