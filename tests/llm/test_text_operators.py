"""The text-corpus operators on small made-up tables, against brute force and exact round trips."""

import math
import os
import random
import re
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from branchlens.llm import (
    bpe_automaton, chat_format, decontaminate, language_model, near_dedup, passage_dedup, quality, token_files, toxicity, vector_search,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string"


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed: int, n: int) -> list[str]:
    """Invented words."""
    r = random.Random(seed)
    return ["".join(r.choice(["ka", "to", "mi", "re", "sul", "ven"]) for _ in range(r.randint(2, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: plain, copied, nearly copied, sharing a passage, empty, blank, null and very long ones."""
    base, passage = prose(1, 200), " ".join(prose(2, 60))
    texts = [" ".join(base), " ".join(base).upper(), " ".join([*base[:100], "changed", *base[101:]]), None, "", " \n\t ", "one", "ONE",
             f"{' '.join(prose(3, 30))} {passage}\n{' '.join(prose(4, 30))}", f"{passage} {' '.join(prose(5, 40))}", " ".join(prose(6, 20_000)),
             "the  end <|endoftext|> 漢字 's\r\n", " ".join(prose(7, 150))]
    rows = [(10 * i, t, "en" if i % 2 else None, "web", None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).persist()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_bpe_equals_the_library_and_decodes_back(docs, nothing):
    tokenizer = bpe_automaton.read_tokenizer(path("byte_bpe_50k.json"))
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    rows = bpe_automaton.decode(bpe_automaton.encode(docs, tokenizer), tokenizer).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r.ids == library.encode(r.text or "", add_special_tokens=False).ids and r.decoded == (r.text or "")
    assert bpe_automaton.encode(nothing, tokenizer).count() == 0


def test_token_files_hold_all_ids_in_order(spark, docs, nothing):
    spec = bpe_automaton.read_tokenizer(path("word_bpe_49k.json"))
    library, folder, start = Tokenizer.from_str(spec), tempfile.mkdtemp(prefix="run-tokens-"), 0
    files = token_files.write_sequences(docs, spec, folder, length=64)
    found = {r.doc_id: r for r in token_files.read_documents(spark, files).collect()}
    for d in sorted(docs.collect()):
        ids = [*library.encode(d.text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(found[d.doc_id].ids, "<u4").tolist() == ids and found[d.doc_id].start == start
        start += len(ids)
    reader = token_files.open_sequences(files.first().path)
    assert reader.schema.field("ids").type.list_size == 64
    assert token_files.read_documents(spark, token_files.write_sequences(nothing, spec, folder)).count() == 0


def test_near_duplicates_equal_brute_force(spark, docs, nothing):
    texts = {r.doc_id: r.text for r in docs.collect()}
    chain = prose(8, 60)  # each step changes a little, so that only neighbours are alike
    for i in range(12):
        texts[1000 + i] = " ".join(["x" if j < 3 * i else w for j, w in enumerate(chain)])
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w)} if 0 < len(w) < 2 else set(zip(w, w[1:]))
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.component_id, r.n_shingles, r.kept) for r in near_dedup.near_duplicates(table, words_each=2).collect()}
    assert found == {i: (group[i], len(sets[i]), group[i] == i) for i in texts}
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_groups_larger_than_a_block_give_the_same_result(spark, monkeypatch):
    words = prose(9, 80)
    rows = [(i, " ".join([*words[:i], f"new{i}", *words[i + 1 :]])) for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    whole = sorted(near_dedup.near_duplicates(table, words_each=2).collect())
    monkeypatch.setattr(near_dedup, "BLOCK", 8)
    assert sorted(near_dedup.near_duplicates(table, words_each=2).collect()) == whole
    assert {r.component_id for r in whole} == {0}


def test_repeated_passages_equal_brute_force(docs, nothing):
    texts = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower()) for r in docs.collect()}
    seen, spans, later = {}, {}, {}
    for i in sorted(texts):
        for j in range(len(texts[i]) - 49):
            seen.setdefault(tuple(texts[i][j : j + 50]), []).append((i, j))
    for places in seen.values():
        for n, (i, j) in enumerate(places if len(places) > 1 else []):
            spans.setdefault(i, set()).update(range(j, j + 50))
            later.setdefault(i, set()).update(range(j, j + 50) if n else [])
    rows = passage_dedup.repeated_spans(docs)
    covered = lambda found: {x for s in found for x in range(s.start, s.end)}
    assert {r.doc_id: covered(r.spans) for r in rows.collect()} == spans
    assert {r.doc_id: covered(r.later) for r in rows.collect()} == later
    cut = {r.doc_id: r.text for r in passage_dedup.remove_repeats(docs, rows).collect()}
    assert cut[10] == "" and cut[30] is None and " ".join(cut[90].split()) == " ".join(prose(5, 40)) and len(cut) == len(texts)
    assert passage_dedup.repeated_spans(nothing).count() == 0


def test_leaks_are_found_also_reworded(spark, docs, nothing):
    items = [prose(100 + i, 30) for i in range(5)]
    changed = [w if i % 8 else "other" for i, w in enumerate(items[1])]
    leaks = [(501, " ".join([*prose(20, 300), *items[0], *prose(21, 50)])), (502, " ".join([*prose(22, 90), *changed]).upper()), (503, " ".join(items[2][:12]))]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(leaks, "doc_id long, text string"))
    benchmark = spark.createDataFrame([*((i, " ".join(w)) for i, w in enumerate(items)), (7, None), (8, ""), (None, "x")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.benchmark_matches(table, benchmark).collect()} == {(501, 0), (502, 1)}
    assert decontaminate.benchmark_matches(nothing, benchmark).count() == 0
    assert decontaminate.benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_leaks_that_many_documents_hold_are_found(spark):
    """Made-up documents, a third of which hold one item; another item has only common words."""
    item, common = prose(200, 30), prose(201, 12)
    changed = [w if i % 8 else "other" for i, w in enumerate(item)]
    texts = [[*prose(300 + i, 100), *([], item, changed)[max(0, i % 6 - 3)], *prose(400 + i, 40), *common[::-1]] for i in range(60)]
    texts[0] += [*prose(500, 80), *common]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(common))], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_matches(table, benchmark).collect()}
    assert found == {(0, 2)} | {(i, 1) for i in range(60) if i % 6 > 3}


@pytest.mark.parametrize("holders", [1, 4, 20])
def test_spread_leaks_are_found_however_many_documents_hold_them(spark, holders):
    """Made-up documents with two other words between each two of the item's."""
    item = prose(700, 30)
    spread = lambda i: [w for own, a, b in zip(item, prose(710 + i, 30), prose(800 + i, 30)) for w in (own, a, b)]
    texts = [[*prose(900 + i, 70), *(spread(i) if i < holders else []), *prose(1000 + i, 40)] for i in range(60)]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert {r.doc_id for r in decontaminate.benchmark_matches(table, benchmark).collect()} == set(range(holders))


def test_reworded_leak_among_words_of_other_items(spark):
    """A made-up passage in which one item's words are few among those of the other items."""
    items = [prose(600 + i, 16) for i in range(12)]
    others = [w for i in items[1:] for w in i]
    random.Random(4).shuffle(others)
    changed = [w if i % 4 else "other" for i, w in enumerate(items[0])]
    table = spark.createDataFrame([(1, " ".join([*others[:50], *changed, *others[50:]])), (2, " ".join(others)), (3, " ".join(items[0][::-1]))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    assert [tuple(r) for r in decontaminate.benchmark_matches(table, benchmark).collect()] == [(1, 0, 0.75)]


def test_neutral_mentions_are_not_toxic(spark, nothing):
    """Made-up sentences in which one group occurs mostly in toxic texts."""
    r = random.Random(3)
    rows = [(i, f"{' '.join(prose(i, 12))} {'stupid' if i % 2 else 'kind'} {'women' if r.random() < (0.9 if i % 2 else 0.1) else 'men'}", i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    asked = spark.createDataFrame([(1, "these women are here"), (2, "these men are here"), (3, "stupid people"), (4, None), (5, "")], "doc_id long, text string")
    gap = []
    for penalty in (0.0, 5.0):
        model = toxicity.fit_toxicity(table.drop("toxic"), table.drop("text"), swap_penalty=penalty)
        s = {r.doc_id: r.score for r in toxicity.score_toxicity(asked, model).collect()}
        gap.append(abs(math.log(s[1] / (1 - s[1])) - math.log(s[2] / (1 - s[2]))))
        assert s[3] > 0.5 and 0 <= s[4] == s[5] <= 1
    assert gap[1] < 0.5 * gap[0]
    assert toxicity.score_toxicity(nothing, toxicity.fit_toxicity(nothing, table.limit(0))).count() == 0


def test_quality_on_held_out_rows(spark, docs, nothing):
    """Made-up good prose and junk of repeated signs."""
    rows = [(i, " ".join(prose(i, 40)) if i % 3 else " ".join(w + "%%%" for w in prose(i, 40)), "en", "a" if i % 3 else "b", i % 3 > 0) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, good boolean")
    model = quality.fit_quality(table, table.where("doc_id % 4 = 0").select("doc_id", F.col("good").cast("int").alias("quality")))
    scored = quality.score_quality(table.where("doc_id % 4 <> 0"), model)
    assert scored.where("(score > 0.5) = good").count() > 0.95 * scored.count()
    assert quality.score_quality(docs, model).where("score between 0 and 1").count() == docs.count()
    assert quality.score_quality(nothing, quality.fit_quality(nothing, spark.createDataFrame([], "doc_id long, quality int"))).count() == 0


def test_language_model_beats_the_unigram_model(spark, docs, nothing):
    table = spark.createDataFrame([(i, " ".join(prose(i, 120))) for i in range(80)], "doc_id long, text string")
    rows = language_model.score_texts(table, table.where("doc_id >= 20")).where("doc_id < 20").collect()
    assert len(rows) == 20 and sum(r.score for r in rows) > sum(r.base_score for r in rows) and all(r.n_tokens == 121 and r.train_tokens == 60 * 121 for r in rows)
    odd = {r.doc_id: r for r in language_model.score_texts(docs, docs).collect()}
    assert len(odd) == docs.count() and odd[30].n_tokens == 1 and all(math.isfinite(r.score) and r.n_known == r.n_tokens for r in odd.values())
    assert all(math.isfinite(r.score) for r in language_model.score_texts(docs, nothing).collect())


def test_language_model_knows_which_words_follow(spark):
    """Made-up sentences, scored as they were learned and with their words in another order."""
    phrases = [prose(700 + i, 8) for i in range(12)]
    training = [(i, " ".join(w for j in range(5) for w in phrases[(i * 5 + j * (i % 7 + 1)) % 12])) for i in range(60)]
    asked = [(1, " ".join(phrases[0] + phrases[1])), (2, " ".join((phrases[0] + phrases[1])[::-1]))]
    kind = "doc_id long, text string"
    found = {r.doc_id: r for r in language_model.score_texts(spark.createDataFrame(asked, kind), spark.createDataFrame(training, kind)).collect()}
    assert abs(found[1].base_score - found[2].base_score) < 1e-9 and found[1].score > found[2].score + 10


def test_nearest_vectors_against_brute_force(spark):
    chance = np.random.default_rng(1)
    points = chance.standard_normal((600, 8)).astype("f4")
    points[50:90] = points[50]  # copies, more than are asked for
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(1000, None), (1001, []), (1002, [0.0] * 8), (1003, [float("nan")] * 8), (1004, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in vector_search.nearest(table, table.where("vec_id % 20 = 0"), 10).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 600, 20):
        score = points.astype("f8") @ points[q].astype("f8")
        score[q] = -np.inf
        assert len(found[q]) == 10
        hits += len(set(np.lexsort((np.arange(600), -score))[:10].tolist()) & set(found[q]))
    assert len(found) == 30 and hits >= 0.9 * 300
    assert found[60] == [i for i in range(50, 61) if i != 60]
    assert vector_search.nearest(table.limit(0), table, 10).count() == 0


def test_preference_pairs(spark):
    """Made-up chat turns."""
    rows = [(1, c, t, role, text) for c in (True, False) for t, role, text in ((0, "user", "Hi"), (1, "assistant", "Hello" if c else "What"), (2, "user", None))]
    rows += [(2, True, 0, "user", "alone"), (3, True, 0, "user", "same"), (3, False, 0, "user", "same"), (None, True, 0, "user", "x"), rows[0]]
    found = chat_format.preference_format(spark.createDataFrame(rows, "pair_id long, chosen boolean, turn long, role string, text string")).collect()
    assert len(found) == 1 and found[0].prompt == "<|im_start|>user\nHi<|im_end|>\n" and found[0].n_prompt_turns == 1
    assert [p.text for p in found[0].chosen if p.train] == ["Hello<|im_end|>"] and [p.text for p in found[0].rejected if p.train] == ["What<|im_end|>"]
    assert "".join(p.text for p in found[0].chosen) == "<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user\n<|im_end|>\n"
