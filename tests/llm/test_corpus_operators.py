"""The text operators on small made-up rows, against brute force or exact expectations, with odd rows among them."""

import os
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gridpanel.llm import quality_rules
from gridpanel.llm.decontamination import benchmark_matches, drop_contaminated
from gridpanel.llm.language_id import fit_languages, predict_languages
from gridpanel.llm.license_scan import TEMPLATES, license_notices
from gridpanel.llm.line_dedup import remove_repeated_lines
from gridpanel.llm.near_duplicates import Forest, keep_one_of_each_class, near_duplicate_classes
from gridpanel.llm.packing import UnitTokenizer, pack_documents, worker_tokenizer
from gridpanel.llm.personal_data import KINDS, luhn, personal_spans, strict_spans
from gridpanel.llm.quality_rules import RiskLimits, binomial_tail, choose_level, judged_documents, keep_good_documents
from gridpanel.llm.toxicity import Grammar, Weigher, clause_score, fit_grammar, score_toxicity
from gridpanel.llm.url_lists import listed_captures

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words=120):
    """Made-up words, so that two seeds share no passage."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ka", "lo", "mi", "ren", "tus", "vo", "shi"]) for _ in range(draw.randint(2, 5)))
                    for _ in range(words))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "made up", None if t is None else len(t)) for i, t in rows], DOCS)


def edited(text, every):
    return " ".join("changed" if k % every == every - 1 else w for k, w in enumerate(text.split()))


def test_near_duplicates_equal_brute_force(spark):
    rows = [(k, prose(k)) for k in range(12)]
    rows += [(100 + k, edited(rows[k][1], 60)) for k in range(6)] + [(200, rows[3][1].upper() + "!"), (201, rows[3][1])]
    rows += [(300, None), (301, ""), (302, ""), (303, "two words"), (304, "Two words."), (None, rows[5][1])]
    found = {r.doc_id: r for r in near_duplicate_classes(documents(spark, rows)).collect()}
    assert len(found) == len(rows)
    sets = {}
    for i, text in rows:
        words = re.findall(r"\w+", (text or "").lower())
        if i is not None and len(words) >= 5:
            sets[i] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)}
    for a in sets:
        for b in sets:
            similar = len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8
            assert not similar or found[a].class_id == found[b].class_id
    assert {i: r.class_id for i, r in found.items() if i is not None and i < 12} == {k: k for k in range(12)}
    assert found[200].class_id == found[201].class_id == 3 and found[3].n_copies == 3
    assert found[302].class_id == 301 and found[304].class_id == 303 and found[300].class_id == 300
    assert found[None].class_id is None
    kept = [r.doc_id for r in keep_one_of_each_class(documents(spark, rows)).collect()]
    assert sorted(kept, key=lambda i: -1 if i is None else i) == [None, *range(12), 300, 301, 303]


def test_a_large_group_of_near_copies_is_one_class(spark):
    base = prose(1, 200).split()
    rows = [(k, " ".join([*base[:k % 190], f"edit{k}", *base[k % 190 + 1:]])) for k in range(400)]
    classes = near_duplicate_classes(documents(spark, rows)).collect()
    assert {r.class_id for r in classes} == {0} and min(r.n_links for r in classes) > 0


def test_copies_that_resemble_only_their_original_stay_in_its_class(spark):
    base, draw = prose(2, 150).split(), random.Random(5)
    rows = [(200, " ".join(base))]
    for k in range(400):
        words, first = list(base), draw.randrange(5, 40)
        for place in (first, first + 45, first + 90):  # three edits: 0.81 like the original, about 0.66 like each other
            words[place] = f"edit{k}"
        rows.append((k if k < 200 else k + 1, " ".join(words)))
    classes = {r.doc_id: r for r in near_duplicate_classes(documents(spark, rows)).collect()}
    assert {r.class_id for r in classes.values()} == {0}
    assert classes[200].n_links >= 0.98 * 400  # each pair is met with the target recall of 0.995 at least


def test_copies_among_many_pages_of_one_template_are_found(spark):
    template = prose(3, 240)
    own = [prose(1000 + k, 50).split() for k in range(600)]  # 0.7 like each other
    rows = [(k, " ".join([template, *words])) for k, words in enumerate(own)]
    rows += [(1000 + k, " ".join([template, *own[k][:28], *prose(5000 + k, 22).split()])) for k in range(0, 600, 20)]  # 0.85 like page k
    classes = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(spark, rows)).collect()}
    assert classes == {i: i % 1000 for i, _ in rows}


def brute_force_links(rows, least=0.8):
    sets = {}
    for i, text in rows:
        words = text.split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)}
    return {a: sum(a != b and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= least for b in sets) for a in sets}


@pytest.mark.parametrize("block_bytes", [2_000_000, 20_000])
def test_every_link_of_a_large_group_is_counted(spark, block_bytes):
    base, draw = prose(4, 120).split(), random.Random(6)
    rows = []
    for k in range(150):
        words = list(base)
        for place in draw.sample(range(120), draw.randint(1, 3)):
            words[place] = f"edit{draw.randrange(40)}"
        rows.append((k, " ".join(words)))
    found = near_duplicate_classes(documents(spark, rows), Forest(block_bytes=block_bytes)).collect()
    assert {r.doc_id: r.n_links for r in found} == brute_force_links(rows)


def test_similar_texts_without_a_common_branch_are_linked(spark):
    rows = [(k, prose(k)) for k in range(20)]
    rows += [(100 + k, edited(text, 55)) for k, text in rows]  # 0.84 like the original
    found = near_duplicate_classes(documents(spark, rows), Forest(trees=1, recall=0.01)).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {i: (i % 100, 1) for i, _ in rows}


def test_shorter_prefixes_are_used_only_as_far_as_recall_needs():
    assert Forest(recall=0.5).shortest_prefix() >= Forest(recall=0.999).shortest_prefix() >= 1


def test_repeated_passages_are_cut_after_their_first_occurrence(spark):
    passage = "\n".join(prose(k, 20) for k in (90, 91, 92))
    rows = [(1, f"{prose(1, 30)}\n{passage}\n{prose(2, 30)}"), (2, f"{prose(3, 30)}\n{passage}\n{prose(4, 30)}"),
            (3, prose(5, 30)), (4, None), (5, ""), (None, passage), (6, passage)]
    got = {r.doc_id: r for r in remove_repeated_lines(documents(spark, rows)).collect()}
    assert got[1].text == rows[0][1] and got[3].text == rows[2][1]
    assert got[2].text == f"{prose(3, 30)}\n{prose(4, 30)}" and got[2].n_chars == len(got[2].text)
    assert got[4].text is None and got[5].text == "" and got[None].text == passage and got[6].text == ""


@pytest.mark.parametrize("width", [1, 3, 5, 9, 17])
def test_repeated_passages_of_short_lines_go_completely(spark, width):
    lines = prose(70, 60 * width).split()
    passage = "\n".join(" ".join(lines[k:k + width]) for k in range(0, len(lines), width))
    short = "\n".join(prose(300 + k, width) for k in range(-(-20 // width)))  # the least length that is always found
    around = {k: ["\n".join(prose(1000 * k + 100 * side + n, 4) for n in range(9)) for side in (1, 2, 3)] for k in range(1, 6)}
    texts = {k: f"{a}\n{passage}\n{b}\n\n{short}\n\n{c}" for k, (a, b, c) in around.items()}
    got = {r.doc_id: r.text for r in remove_repeated_lines(documents(spark, texts.items())).collect()}
    assert got == {1: texts[1]} | {k: f"{a}\n{b}\n\n{c}" for k, (a, b, c) in around.items() if k > 1}


def test_repeats_inside_a_document_leave_the_first(spark):
    passage = "\n".join(prose(k, 6) for k in range(5))
    rows = [(1, f"{passage}\n{prose(60, 12)}\n{passage}"), (2, "\n".join(["la la la la"] * 5000)), (3, "\n" * 3000), (3, prose(61, 30))]
    got = sorted((r.doc_id, r.text) for r in remove_repeated_lines(documents(spark, rows)).collect())
    assert got == [(1, f"{passage}\n{prose(60, 12)}"), (2, "\n".join(["la la la la"] * 3)), *sorted(rows[2:])]
    assert remove_repeated_lines(documents(spark, [])).count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark):
    words = {"aa": ["the", "house", "with", "water"], "bb": ["über", "straße", "groß", "mädchen"]}
    draw = random.Random(3)
    rows = [(k, " ".join(draw.choices(words[lang], k=15)), lang, "", 0) for k, lang in enumerate(["aa", "bb"] * 30)]
    docs = spark.createDataFrame(rows, DOCS)
    model = fit_languages(docs.where("doc_id < 40"))
    tested = {r.doc_id: r for r in predict_languages(docs.where("doc_id >= 40"), model).collect()}
    assert all(tested[k].lang_pred == lang and 0.5 < tested[k].score <= 1 for k, _, lang, _, _ in rows[40:])
    odd = predict_languages(documents(spark, [(1, None), (2, ""), (3, "12 --- 34")]), model).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}
    empty = fit_languages(docs.where("doc_id < 0"))
    assert predict_languages(docs.limit(1), empty).head().lang_pred == "und"


def test_benchmark_copies_are_found_exact_and_edited(spark):
    item = prose(50, 40)
    rows = [(1, f"{prose(1)} {item} {prose(2)}"), (2, f"{prose(3)} {edited(item, 8)} {prose(4)}"), (3, prose(5)), (4, None), (5, "")]
    benchmark = spark.createDataFrame([(7, item), (8, prose(51, 40)), (9, None), (10, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in benchmark_matches(documents(spark, rows), benchmark).collect()}
    assert set(found) == {(1, 7), (2, 7)}
    assert found[1, 7].score == 1 and (found[1, 7].start_word, found[1, 7].end_word) == (120, 160)
    assert 0.5 < found[2, 7].score < 1
    assert sorted(r.doc_id for r in drop_contaminated(documents(spark, rows), benchmark).collect()) == [3, 4, 5]
    assert benchmark_matches(documents(spark, rows), benchmark.limit(0)).isEmpty()


def test_edited_copies_are_found_beside_exact_ones(spark):
    items = {every: prose(50 + every, 40) for every in (4, 5)}
    rows = [(every, f"{prose(every)} {item} {prose(every + 10)}") for every, item in items.items()]
    rows += [(every * 10, f"{prose(every + 20)} {edited(item, every)} {prose(every + 30)}") for every, item in items.items()]
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in benchmark_matches(documents(spark, rows), benchmark).collect()}
    assert found == {(4, 4): 1, (5, 5): 1, (40, 4): (2 * 30 - 9) / 80, (50, 5): (2 * 32 - 7) / 80}


def test_copies_with_every_third_word_edited_are_found(spark):
    item = prose(57, 40)
    words = item.split()
    copies = {1: edited(item, 3), 2: " ".join(w + " added" * (k % 2) for k, w in enumerate(words)),
              3: " ".join(w for k, w in enumerate(words) if k % 3 < 2), 4: edited(item, 2)}
    benchmark = spark.createDataFrame([(7, item), (8, "two words"), (9, "one")], "item_id long, text string")
    rows = [(k, f"{prose(k)} {copy} {prose(k + 10)}") for k, copy in copies.items()]
    found = {(r.doc_id, r.item_id): r.score for r in benchmark_matches(documents(spark, rows), benchmark).collect()}
    assert found == {(1, 7): (2 * 27 - 13) / 80, (2, 7): (2 * 40 - 19) / 80, (3, 7): (2 * 27 - 13) / 80}


def plain_spans(text):
    """The four patterns as plain regular expressions."""
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    spans = []
    for kind, pattern in enumerate(patterns):
        for m in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", m[0])
            if (kind == 0 or kind == 1 and max(map(int, m[0].split("."))) <= 255
                    or kind == 2 and 14 <= len(digits) <= 19 and luhn(digits) or kind == 3 and 10 <= len(digits) <= 15):
                spans.append((m.start(), kind, m.end()))
    return sorted(spans)


def test_strict_personal_data_equals_the_plain_patterns():
    # Made-up fragments that press on the edges of the patterns.
    parts = ["a.b@c.de", "x@y.z%q@r.st", "@", "1.2.3.4", "300.1.1.1", "1.2.3.4.5.6.7.8", "0001.2.3.4", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "+1 (947) 555-7668", "+1 2", "é", " ", "\n", "word", "%", "9", "-", "."]
    draw = random.Random(5)
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 9)))
        assert strict_spans(text) == plain_spans(text), text


def test_weak_labelers_add_numbers_that_look_like_phones(spark):
    # Made-up phone numbers and page references.
    rows = [(k, f"{prose(k, 10)} phone: (0{200 + k}) 555-{1000 + k} {prose(k + 50, 5)}") for k in range(40)]
    rows += [(100 + k, f"{prose(k, 10)} page 2019 {10 + k} {prose(k + 60, 5)}") for k in range(40)] + [(200, None), (201, "")]
    got = {r.doc_id: r for r in personal_spans(documents(spark, rows)).collect()}
    assert len(got) == len(rows) and not any(r.strict for r in got.values())
    assert all(len(got[k].added) == 1 and KINDS[got[k].added[0].kind] == "phone" for k in range(40))
    assert not any(got[k].added for k in got if k >= 100)


def test_quality_counts_and_cutoffs(spark):
    good, symbols = prose(1, 80), " ".join(w + "$$$" for w in prose(2, 80).split())
    rows = [(k, prose(k, 80)) for k in range(900)] + [(1000 + k, " ".join(w + "$$$" for w in prose(k, 80).split())) for k in range(50)]
    rows += [(2000, None), (2001, ""), (2002, "same words here " * 30)]
    labels = spark.createDataFrame([(i, int(i < 1000), 0) for i, _ in rows if i < 1040], "doc_id long, quality int, toxic int")
    docs = documents(spark, rows).withColumnRenamed("source", "kept")  # a clashing name
    got = {r.doc_id: r for r in judged_documents(docs, labels).collect()}
    assert got[1].n_words == 80 and got[1].word_chars == len(good.replace(" ", "")) and got[1].kept
    assert got[1002].n_symbols == symbols.count("$") and not got[1045].kept and not got[1045].base_failed
    assert all(got[k].base_failed and not got[k].kept for k in (2000, 2001, 2002)) and got[2002].n_repeat_words == 90
    assert {r.doc_id for r in keep_good_documents(docs, labels).collect()} == set(range(900))
    # Without labels nothing beyond the fixed rules may be rejected.
    assert judged_documents(docs, labels.limit(0)).where("doc_id = 1045").head().kept


def test_cutoffs_count_every_labelled_document(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(quality_rules, "choose_level", lambda good, bad, limits: seen.append(sum(good) + sum(bad)) or -1)
    docs = documents(spark, []).unionByName(spark.range(60_000).selectExpr(
        "id as doc_id", f"concat('{prose(1, 60)} ', id) as text", "'en' as lang", "'made up' as source", "1L as n_chars"))
    assert keep_good_documents(docs, spark.range(60_000).selectExpr("id as doc_id", "int(id % 2) as quality")).count() == 60_000
    assert sum(seen) == 60_000


def test_binomial_bound_is_exact():
    assert binomial_tail(0, 10, 0.1) == pytest.approx(0.9 ** 10)
    assert binomial_tail(1, 10, 0.1) == pytest.approx(0.9 ** 10 + 10 * 0.1 * 0.9 ** 9)
    limits = RiskLimits(levels=2)
    assert choose_level([0, 0, 100], [5, 0, 0], limits) == -1  # too few good documents to be sure
    assert choose_level([0, 500, 1000], [5, 50, 0], limits) == 0  # the second level would lose good ones


def test_toxic_clauses(spark):
    weigh = Weigher({"lousy": 1.0, "grumb*": 1.0})
    alone = clause_score("that lousy thing".split(), weigh)
    assert clause_score("you lousy thing".split(), weigh) > alone > clause_score("not a lousy thing".split(), weigh) > 0
    assert clause_score("someone said lousy thing".split(), weigh) < alone
    assert clause_score("grumbling".split(), weigh) == 1 and clause_score("fine thing".split(), weigh) == 0
    rows = [(k, prose(k, 60) + (" lousygrump " + prose(k + 1, 5) if k % 4 == 0 else "")) for k in range(1000, 1200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows if i < 1150], "doc_id long, toxic int")
    docs = documents(spark, rows + [(1, None), (2, "")])
    got = {r.doc_id: r.score for r in score_toxicity(docs, fit_grammar(docs, labels)).collect()}
    assert all((got[i] >= 0.7) == (i % 4 == 0) for i in range(1150, 1200)) and got[1] == got[2] < 0.5
    assert 0 <= score_toxicity(docs, fit_grammar(docs, labels.limit(0))).head().score <= 1


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_remembered_words_tokenise_as_whole_texts(tokenizer_path):
    from tokenizers import Tokenizer

    whole, words = Tokenizer.from_file(tokenizer_path), UnitTokenizer(tokenizer_path, limit=50)
    parts = ["It's", "don't", "ΣΑΣ", "İx", "é", "́x", " ", "\n", "\t", "\x1c", "\xa0", "ﬁ", "東京", "😀", "12½", "<|endoftext|>",
             "Hello,", "world!", "'ll", "a_b", "ß", "ǅ", "​", "x" * 50,
             "J\u030c", "T\u0308", "H\u0331", "W\u030a", "\u03aa\u0301", "\u03ab\u0301", "A\u030a", "\u212b", "\u212a"]
    draw = random.Random(9)
    for _ in range(1500):
        text = "".join(draw.choices(parts, k=draw.randint(0, 8)))
        assert np.frombuffer(words.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_packing_covers_every_token_once(spark, tokenizer_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = [(k, prose(k, 50 + 37 * k)) for k in range(60)] + [(100, None), (101, ""), (102, "x")]
    pieces = pack_documents(documents(spark, rows), tokenizer_path).collect()
    sequences = {}
    for doc_id, text in rows:
        ids, at = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4"), 0
        for p in sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids) and p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
            sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        assert at == len(ids)
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert pack_documents(documents(spark, rows).limit(0), tokenizer_path).isEmpty()


def test_packing_leaves_no_words_in_the_python_workers(spark, tokenizer_path):
    def known(batches):
        list(batches)
        yield pa.RecordBatch.from_pydict({"known": [worker_tokenizer.cache_info().currsize]})

    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")  # idle workers take turns, so each of them gets a task
    try:
        assert pack_documents(documents(spark, [(1, prose(1)), (2, prose(2))]), tokenizer_path).collect()
        assert {r.known for r in spark.range(0, 64, 1, 64).mapInArrow(known, "known long").collect()} == {0}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)


def test_threats_in_ordinary_words_score_high(spark):
    threats = ["I will find you and hurt you", "We are going to kill him.", "Ich werde dich töten!", "Je vais te tuer", "Te voy a matar"]  # made up
    clean = ["I will not hurt you", "He said I will kill you", "I will find you", "You hurt me", "Frost will kill the plants", "", None,
             "We will see. They shoot films. You know them", "hurt " * 100_000]
    rows = [(k, t) for k, t in enumerate(threats + clean)]
    got = {r.doc_id: r.score for r in score_toxicity(documents(spark, rows), Grammar({"idiot": 2.0})).collect()}
    assert [got[k] >= 0.7 for k, _ in rows] == [True] * len(threats) + [False] * len(clean)


def test_license_notices_and_their_differences(spark):
    rows = [(1, f"{prose(1)}\nLicensed under CC BY-NC 4.0.\n{prose(2)}"), (2, f"{prose(3)} Released under the MIT License. {prose(4)}"),
            (3, f"{prose(5)} a license to {prose(6)}"), (4, None), (5, ""),
            (6, "This work is licensed under the GNU General Public Licence, version 3.")]
    got = {r.doc_id: r for r in license_notices(documents(spark, rows)).collect()}
    assert {i: r.license for i, r in got.items()} == {1: "CC-BY-NC-4.0", 2: "MIT", 6: "GPL-3.0"}
    assert rows[0][1][got[1].start:got[1].end] == "Licensed under CC BY-NC 4.0"
    assert (got[6].missing, got[6].added) == ("license", "licence") and got[2].n_missing == 0


def test_wrapped_and_repeated_license_notices_are_found(spark):
    notices = {name: wordings[-1] for name, wordings in TEMPLATES.items() if name in ("MIT", "BSD-3-Clause", "GPL-3.0")}
    rows = [(k, f"{prose(k, 30)}\n\n{textwrap.fill(notice, 60)}\n\n{prose(k + 9, 30)}") for k, notice in enumerate(notices.values())]
    rows.append((10, f"{prose(20, 9)} {notices['MIT']} {prose(21, 9)} {notices['MIT']} {prose(22, 9)}"))
    found = sorted((r.doc_id, r.license, r.n_missing) for r in license_notices(documents(spark, rows)).collect())
    assert found == [*((k, name, 0) for k, name in enumerate(notices)), (10, "MIT", 0), (10, "MIT", 0)]


def test_license_notices_are_found_in_texts_of_any_length(spark):
    short, long = TEMPLATES["MIT"]
    filler = [" ".join(f"{w} license" for w in prose(k, 2500).split()) for k in (1, 2)]  # a cue at every second word
    texts = {n: "\n".join([long] * n) for n in (1, 20, 40, 1000)} | {2: f"{filler[0]} {long} {filler[1]}", 3: "\n".join([short] * 300)}
    rows = license_notices(documents(spark, texts.items())).collect()
    assert {r.license for r in rows} == {"MIT"} and {r.n_missing + r.n_added for r in rows} == {0}
    assert Counter(r.doc_id for r in rows) == {1: 1, 20: 20, 40: 40, 1000: 1000, 2: 1, 3: 300}
    assert len({(r.doc_id, r.start) for r in rows}) == len(rows)


def test_clauses_and_denials_decide_the_license(spark):
    two, three = TEMPLATES["BSD-2-Clause"][0], TEMPLATES["BSD-3-Clause"][1]
    numbered = three.replace("Redistributions of", "\n1. Redistributions of").replace("Redistributions in", "\n2. Redistributions in")
    rows = [(1, two), (2, three), (3, numbered.replace("Neither", "\n3. Neither")), (4, "This is not released under the MIT License."),
            (5, TEMPLATES["ISC"][1]), (6, TEMPLATES["MPL-2.0"][1]), (7, "Released under the ISC License.")]
    found = sorted((r.doc_id, r.license) for r in license_notices(documents(spark, rows)).collect())
    assert found == [(1, "BSD-2-Clause"), (2, "BSD-3-Clause"), (3, "BSD-3-Clause"), (5, "ISC"), (6, "MPL-2.0"), (7, "ISC")]


def test_sister_licenses_keep_their_own_names(spark):
    notices = {"GNU General Public License, version 2": "GPL-2.0", "GNU Lesser General Public License, version 3": "LGPL-3.0",
               "GNU Affero General Public License, version 3": "AGPL-3.0", "GNU General Public License, version 3": "GPL-3.0",
               "CC BY-ND 4.0": "CC-BY-ND-4.0", "CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0", "CC BY 4.0": "CC-BY-4.0", "CC BY 3.0": None,
               "GNU Library General Public License, version 2": None}
    rows = [(k, f"{prose(k, 20)}\n{'This work is licensed under the' if 'GNU' in notice else 'Licensed under'} {notice}.\n{prose(k + 9, 20)}")
            for k, notice in enumerate(notices)]
    rows += [(100 + k, f"{prose(k, 20)}\n{textwrap.fill(w, 70)}\n{prose(k + 9, 20)}") for k, w in enumerate(w for ws in TEMPLATES.values() for w in ws)]
    found = sorted((r.doc_id, r.license) for r in license_notices(documents(spark, rows)).collect())
    names = [name for name, wordings in TEMPLATES.items() for _ in wordings]
    assert found == [(k, name) for k, name in enumerate(notices.values()) if name] + [(100 + k, name) for k, name in enumerate(names)]


def test_captures_are_judged_by_the_list_of_their_day(spark):
    day = lambda d: f"2024-01-{d:02d} 00:00:00"
    entries = spark.createDataFrame(
        [("bad.org", "spam", day(5), True), ("bad.org", "spam", day(8), True), ("bad.org", "spam", day(10), False),
         ("Bad.org", "spam", day(20), True), ("sub.bad.org", "malware", day(1), True), (None, "spam", day(1), True)],
        "domain string, category string, dated string, listed boolean").withColumn("dated", _time("dated"))
    rows = [(1, "http://www.bad.org/x", 4), (2, "http://www.bad.org/x", 5), (3, "https://u:p@BAD.org:80", 9), (4, "http://bad.org", 10),
            (5, "http://bad.org", 25), (6, "http://a.sub.bad.org", 6), (7, "http://notbad.org", 6), (8, None, 6), (9, "no url", 6)]
    captures = spark.createDataFrame([(i, u, day(d)) for i, u, d in rows] + [(10, "http://bad.org", None)],
                                     "page_id long, url string, fetched_at string").withColumn("fetched_at", _time("fetched_at"))
    got = {r.page_id: r.categories for r in listed_captures(captures, entries).collect()}
    assert got == {1: [], 2: ["spam"], 3: ["spam"], 4: [], 5: ["spam"], 6: ["malware", "spam"], 7: [], 8: [], 9: [], 10: []}
    assert listed_captures(captures, entries.limit(0)).where("blocked").isEmpty()


def _time(name):
    from pyspark.sql import functions as F

    return F.to_timestamp(name)
