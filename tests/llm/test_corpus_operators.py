"""The corpus operators against brute force, exact round trips and held-out rows.

All texts, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from waterlens.llm.components import connected_components
from waterlens.llm.decontamination import common_subsequence, find_leaks, word_places
from waterlens.llm.hamming_search import nearest_vectors
from waterlens.llm.language import identify_languages
from waterlens.llm.mixing import cheapest_flow, mix_sources, quotas
from waterlens.llm.ngram_join import _marked, near_duplicates
from waterlens.llm.private_data import KINDS, find_patterns, find_private_data
from waterlens.llm.quality import score_quality
from waterlens.llm.repeats import remove_repeats
from waterlens.llm.sharding import shard_documents
from waterlens.llm.snapshots import format_chats
from waterlens.llm.text import shingle_sets

DOCS = "doc_id long, text string"


def sentences(seed: int, count: int, words: int = 60) -> list[str]:
    """Texts of random words over a small vocabulary with a few very common ones."""
    rng = random.Random(seed)
    vocabulary = ["the", "of", "and"] * 40 + ["".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for _ in range(900)]
    return [" ".join(rng.choices(vocabulary, k=words)) for _ in range(count)]


def edited(text: str, changes: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = "changed" + str(rng.randrange(99))
    return " ".join(words)


def odd_texts() -> list[str | None]:
    return [None, "", " \t\n", "One", "one", "two words", "x" * 300_000, "the " * 3000, "É é ñ 漢字 🙂"]


def test_components_of_chain_and_star(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 130)}


def test_needed_texts_are_found_without_shuffling_texts(spark):
    docs = spark.range(2000).selectExpr("id as doc_id", "repeat(cast(id as string), 9) as text")
    found = _marked(docs, docs.where("doc_id % 40 = 0").selectExpr("doc_id"))
    ids = {row.doc_id for row in found.collect()}
    assert set(range(0, 2000, 40)) <= ids and len(ids) < 60
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, words, percent):
    base = sentences(1, 30)
    texts = odd_texts() + base + [edited(base[k % 5], k % 4, k) for k in range(60)] + [base[0].upper()] * 5
    rows = list(enumerate(texts))
    random.Random(0).shuffle(rows)

    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(found[k:k + words]) for k in range(max(1, len(found) - words + 1))} - {()}

    sets = {k: shingles(text) for k, text in rows}
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], DOCS + ", component_id string").repartition(5)
    got = {row[0]: (row[1], row[2]) for row in near_duplicates(docs, words, percent).collect()}
    assert got == {k: (len(sets[k]), group[k]) for k in sets}
    assert len(set(group.values())) < len(group) - 20
    assert near_duplicates(docs.limit(0), words, percent).count() == 0


def test_near_copies_meet_beside_a_text_that_quotes_their_rarest_words(spark):
    def place(word):
        return shingle_sets(np.frombuffer(word.encode(), np.uint8), np.array([0, len(word)]), 1)[0][0]

    words = sorted((f"word{k}" for k in range(200)), key=place)
    texts = [words[6:106], words[:106], words[6:11] + words[120:175]]
    docs = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], DOCS)
    assert {row.doc_id: row.component_id for row in near_duplicates(docs, 1, 90).collect()} == {0: 0, 1: 0, 2: 2}


def test_repeats_equal_brute_force(spark):
    base = sentences(2, 12)
    texts = odd_texts() + base + [base[0][:150] + base[1][50:260], "abc " * 120, base[2], base[3] + base[3], base[4][7:]]
    texts = [text for text in texts if text is None or len(text) < 20_000]
    seen, expected = set(), {}
    for k, text in enumerate(texts):
        data = (text or "").encode()
        gone = set()
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone.update(range(at, at + 100))
            seen.add(data[at:at + 100])
        runs = sum(at - 1 not in gone for at in gone)
        expected[k] = (len(data), len(gone), runs, bytes(c for at, c in enumerate(data) if at not in gone))
    docs = spark.createDataFrame([*enumerate(texts)], DOCS).repartition(4)
    got = {row[0]: (*row[1:4], bytes(row[4])) for row in remove_repeats(docs).collect()}
    assert got == expected
    assert remove_repeats(docs.limit(0)).count() == 0


def test_leaks_exact_and_reworded(spark):
    items, texts = sentences(3, 20, 30), sentences(4, 60, 200)
    texts[5] += " " + items[2]
    texts[6] = items[3].upper().replace(" ", "\n") + " " + texts[6]
    texts[7] += " " + edited(items[4], 3, 1)
    docs = spark.createDataFrame([*enumerate(odd_texts() + texts)], DOCS)
    benchmark = spark.createDataFrame([*enumerate([*items, None, " "])], "item_id long, text string")
    first = len(odd_texts())
    got = {(row.doc_id - first, row.item_id) for row in find_leaks(docs, benchmark).collect()}
    assert got == {(5, 2), (6, 3), (7, 4)}
    assert find_leaks(docs, benchmark.limit(0)).count() == 0 == find_leaks(docs.limit(0), benchmark).count()


def test_leaks_of_any_length_beside_a_large_benchmark(spark):
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(600)]
    items = [rng.sample(vocabulary, 5 + k % 36) for k in range(1000)]
    texts, expected = [], set()
    for k in range(0, 1000, 9):
        kept = items[k]
        if k % 2:  # the last quarter is the answer and stays; of the rest, words are replaced down to the lesser overlap
            gone = rng.sample(range(len(kept) - max(1, len(kept) // 4)), int(len(kept) * 0.4))
            kept = ["other" if at in gone else word for at, word in enumerate(kept)]
        texts.append(" ".join(rng.choices(vocabulary, k=50) + kept + rng.choices(vocabulary, k=50)))
        expected.add((len(texts) - 1, k))
    docs = spark.createDataFrame([*enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    assert expected <= {(row.doc_id, row.item_id) for row in find_leaks(docs, benchmark).collect()}


def test_leaks_of_items_without_words_of_their_own(spark):
    same = "which river carries more water than all others of this basin"
    templated = [f"what is the name of the {a} {b} station" for a in ("upper", "lower") for b in ("north", "south")]
    docs = spark.createDataFrame([(0, f"they asked {same} yesterday"), (1, f"so {templated[2]} then"), (2, "no question")], DOCS)
    benchmark = spark.createDataFrame([*enumerate([same, same, *templated])], "item_id long, text string")
    got = {(row.doc_id, row.item_id) for row in find_leaks(docs, benchmark).collect() if row.overlap == 1}
    assert got == {(0, 0), (0, 1), (1, 4)}


def test_common_subsequence():
    words = np.array([1, 2, 3, 2, 4], np.uint64)
    assert common_subsequence(word_places(words), 5, np.array([9, 2, 3, 1, 2, 4], np.uint64)) == 4


def test_quality_on_held_out_rows(spark):
    good = sentences(5, 200)
    bad = [" ".join(word.upper() + "!!" for word in text.split()) for text in sentences(6, 100)]
    docs = spark.createDataFrame([(k, text, 1) for k, text in enumerate(good + bad + odd_texts())], DOCS + ", score int")
    labels = spark.createDataFrame([(k, int(k < 200)) for k in range(300)], "doc_id long, quality int")
    rows = score_quality(docs, labels, F.col("doc_id") % 3 == 1).collect()
    assert len(rows) == 300 + len(odd_texts()) and all(0 <= row.score <= 1 for row in rows)
    held = [row.predicted == (row.doc_id < 200) for row in rows if row.held_out and row.doc_id < 300]
    assert sum(held) >= 0.98 * len(held)
    assert {row.score for row in score_quality(docs, labels.limit(0)).collect()} == {1.0}


def test_languages_on_held_out_rows(spark):
    rng = random.Random(7)
    letters = {"aa": "abcdeé", "bb": "abxyzñ"}
    rows = [(k, "".join(rng.choices(letters[lang] + " ", k=200)), lang) for k in range(200) for lang in [("aa", "bb")[k % 2]]]
    docs = spark.createDataFrame(rows + [(900 + k, text, None) for k, text in enumerate(odd_texts())], DOCS + ", lang string")
    got = {row.doc_id: row for row in identify_languages(docs, F.col("doc_id") % 3 == 0).collect()}
    assert all(got[k].lang_pred == lang for k, _, lang in rows if got[k].held_out)
    assert [got[900 + k].lang_pred for k in range(3)] == ["und"] * 3 and got[900].score == 0
    nothing = identify_languages(docs.withColumn("lang", F.lit(None).cast("string")), F.lit(False))
    assert {row.lang_pred for row in nothing.collect()} == {"und"}


def test_nearest_vectors_find_nearly_all(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(1500, 32))
    vectors[700:900] = vectors[3] * np.linspace(1, 2, 200)[:, None]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(5000, None), (5001, [0.0] * 32), (5002, [float("nan")] * 32), (None, [1.0] * 32)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    got = nearest_vectors(table, table.where("vec_id % 50 = 0")).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query, found in got.sort_values("rank").groupby("query_id"):
        cosines = unit @ unit[query]
        cosines[query] = -2
        assert np.allclose(found.score, cosines[found.vec_id]) and list(found["rank"]) == [1, 2, 3, 4, 5]
        hits += int((cosines[found.vec_id] >= np.sort(cosines)[-5] - 1e-12).sum())
    assert got.query_id.nunique() == 30 and hits >= 0.9 * 150
    assert nearest_vectors(table.limit(0), table).count() == 0


def test_repeated_vectors_take_one_place(spark):
    rows = [(0, [1.0, 0.0])] + [(1, [1.0, 0.01])] * 7 + [(k, [1.0, 0.1 * k]) for k in range(2, 9)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    got = nearest_vectors(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [row.vec_id for row in got] == [1, 2, 3, 4, 5]


def test_patterns_follow_plain_expressions():
    plain = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    rng = random.Random(9)
    pieces = ["a@b", "@c.de", ".x", "1.2.3.4", "999.1.2.3", ".5", "4111 1111 1111 1111", "+33 (6) 12.34-56.78", "-", " ", "+", "12", "é", "0" * 30]
    for _ in range(500):
        text, expected = "".join(rng.choices(pieces, k=12)), []
        for kind, pattern in enumerate(plain):
            for match in re.finditer(pattern, text):
                digits = [int(c) for c in match[0] if c.isdigit()]
                luhn = sum(d if k % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for k, d in enumerate(digits[::-1])) % 10 == 0
                if (True, max([0, *map(int, re.findall("[0-9]+", match[0]))]) <= 255, 14 <= len(digits) <= 19 and luhn, 10 <= len(digits) <= 15)[kind]:
                    expected.append((match.start(), kind, match.end()))
        assert find_patterns(text) == sorted(expected)


def test_repeated_numbers_are_found_in_other_forms(spark):
    texts = [f"call +1 (555) 555-{k:04d} now" for k in range(100)] + ["card 4111 1111 1111 1111, again 4111.1111.1111.1111; order 7654329"]
    docs = spark.createDataFrame([*enumerate(texts + odd_texts())], DOCS)
    got = {row.doc_id: [(s.kind, texts[row.doc_id][s.start:s.end], s.usual) for s in row.spans] for row in find_private_data(docs).collect() if row.spans}
    assert got.pop(100) == [("card", "4111 1111 1111 1111", True), ("card", "4111.1111.1111.1111", False)]
    assert len(got) == 100 and all(spans[0][0] == KINDS[3] and len(spans) == 1 for spans in got.values())


def test_numbers_are_found_where_none_has_the_usual_form(spark):
    texts = ["card 4111 1111 1111 1111 ok"] * 100 + ["card 4111.1111.1111.1111, I repeat 4111.1111.1111.1111", "order 7654329"]
    found = find_private_data(spark.createDataFrame([*enumerate(texts)], DOCS)).where("doc_id >= 100").orderBy("doc_id").collect()
    assert [[(s.kind, texts[row.doc_id][s.start:s.end], s.usual) for s in row.spans] for row in found] == [
        [("card", "4111.1111.1111.1111", False)] * 2, []]


def test_shards_and_slots(spark):
    docs = spark.createDataFrame([*enumerate(odd_texts() * 40), (1, "again"), (1, "again"), (None, "no id")], DOCS)
    rows = shard_documents(docs, [1.0] * 6).collect()
    assert len(rows) == docs.count()
    for shard in range(6):
        assert sorted(row.slot for row in rows if row.shard == shard) == list(range(sum(row.shard == shard for row in rows)))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {6}
    weighted = [row.shard for row in shard_documents(spark.range(4000).selectExpr("id doc_id", "'' text"), [1.0, 3.0]).collect()]
    assert abs(sum(weighted) / 4000 - 0.75) < 0.03


def test_quotas_and_flow():
    assert quotas({"a": 10, "b": 100, None: 90}, (1, 2, 3), 3) == pytest.approx({"a": 30, "b": 68, None: 102})
    taken = cheapest_flow({("a",): 10, ("a", "b"): 50, ("b",): 40}, {"a": 60, "b": 40}, 3)
    assert taken == pytest.approx({("a",): 10, ("a", "b"): 50, ("b",): 40})


def test_mix_meets_targets(spark):
    texts = [text[:k % 300] for k, text in enumerate(sentences(10, 900))] + odd_texts()[:3]
    docs = spark.createDataFrame([(k, text, ("s1", "s2", None)[k % 3 if k % 2 else 0]) for k, text in enumerate(texts)], DOCS + ", source string")
    rows = mix_sources(docs).collect()
    assert len(rows) == len(texts) and all(0 <= row.taken <= 3 * row.size for row in rows)
    for source in ("s1", "s2", None):
        own = [row for row in rows if row.source == source]
        assert abs(sum(row.taken for row in own) - own[0].target) <= max(row.size for row in own)
    assert sorted(map(str, mix_sources(docs.repartition(7)).collect())) == sorted(map(str, rows))
    assert mix_sources(docs.limit(0)).count() == 0


def test_snapshots_collapse_into_the_longest_chat(spark):
    turns = [("user", "hi"), ("assistant", None), ("user", "more"), (None, "end")]
    rows = [(chat, 10 * k, *turn) for chat, length in ((1, 2), (2, 4), (3, 4), (4, 1)) for k, turn in enumerate(turns[:length])]
    rows += [(5, 0, "user", "other")] * 3 + [(6, k, "user", str(k)) for k in range(600)]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(row.conv_id, row.part): row for row in format_chats(chats).collect()}
    assert set(got) == {(2, 0), (5, 0), (6, 0), (6, 1), (6, 2)} and got[2, 0].copies == 2
    assert got[2, 0].text == "<|user|>\nhi<|end|>\n<|assistant|>\n<|end|>\n<|user|>\nmore<|end|>\n<|unknown|>\nend<|end|>\n"
    whole = "".join(got[6, part].text for part in range(3))
    assert re.findall(r"\n(\d+)<", whole) == [str(k) for k in range(600)]
