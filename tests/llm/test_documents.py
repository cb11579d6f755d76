"""Operators on documents against brute force, over small rows and odd ones.

All texts, labels and identifiers here are made up for the tests.
"""

import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from stratus.llm import decontamination, licenses, lm_scoring, mixing, ngram_join, personal_data, quality, token_files, toxicity
from stratus.llm.char_tagger import Tagger

SCHEMA = "doc_id long, text string, source string, n_chars long, _block int"
WORDS = "river stone cloud market winter garden letter silver bridge window forest candle".split()


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) * rng.randrange(2) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Near copies, exact copies, null, empty and very long texts, a null source."""
    rng = random.Random(3)
    rows = [sentence(rng, rng.choice([3, 12, 60, 200])) for _ in range(60)]
    for i in range(12):
        changed = rows[i].split()
        changed[len(changed) // 2] = "changed"
        rows += [rows[i], " ".join(changed), rows[i].upper() + " more words here"]
    rows += [None, "", " \n\t", "one", "ONE", sentence(rng, 30_000)]
    data = [(i, t, rng.choice(["a", "b", "é", None]), len(t or ""), 7) for i, t in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def brute_components(rows):
    sets = {}
    for r in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (r["text"] or "").lower())
        n = min(5, len(w))
        sets[r["doc_id"]] = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set()
    found = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((found[a], found[b]))
                found = {i: low if c == high else c for i, c in found.items()}
    return {i: (len(sets[i]), found[i]) for i in sets}


@pytest.mark.parametrize("block", [1_024, 3])
def test_similar_documents_equal_brute_force(corpus, empty, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    got = {r[0]: (r[1], r[2]) for r in ngram_join.similar_documents(corpus).collect()}
    assert got == brute_components(corpus.collect())
    assert ngram_join.similar_documents(empty).count() == 0
    kept = ngram_join.drop_near_duplicates(corpus)
    assert kept.columns == corpus.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, (_, c) in got.items() if i == c}


@pytest.mark.parametrize("marks", [ngram_join.MARKS, 300])
def test_group_links_connect_what_all_pairs_connect(monkeypatch, marks):
    monkeypatch.setattr(ngram_join, "MARKS", marks)
    rng = np.random.default_rng(5)
    base = rng.choice(10_000, 80, replace=False)
    sets = []
    for _ in range(40):
        kept = base[rng.random(80) > rng.choice([0.02, 0.2, 0.6])]
        sets.append(np.unique(np.append(kept, rng.choice(10_000, rng.integers(1, 15)))).astype(np.uint64))
    sets.append(sets[0])

    def components(pairs):
        found = list(range(len(sets)))
        for a, b in pairs:
            found = [min(found[a], found[b]) if c in (found[a], found[b]) else c for c in found]
        return found

    every = [(a, b) for a in range(len(sets)) for b in range(a)
             if ngram_join.links(len(np.intersect1d(sets[a], sets[b])), len(sets[a]), len(sets[b]))]
    assert components(ngram_join.link_group(sets)) == components(every)


def test_benchmark_passages_are_found_and_removed(spark, empty):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    benchmark = spark.createDataFrame([(1, item), (2, "Quick test"), (3, None), (4, "..."), (5, item + " mu")],
                                      "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, f"Before, {item.upper()}! After.", "a", 0, 1), (2, "a QUICK-test. Quick", "a", 0, 1),
         (3, item.rsplit(" ", 2)[0], "a", 0, 1), (4, None, None, None, None), (5, "", "b", 0, 1)], SCHEMA)
    hits = {r["doc_id"]: r for r in decontamination.find_hits(docs, benchmark).collect()}
    assert set(hits) == {1, 2}
    assert hits[1]["n_hit"] == 11 and hits[1]["items"] == ["1", "5"] and tuple(hits[1]["spans"][0]) == (2, 12)
    assert hits[2]["n_hit"] == 2 and hits[2]["items"] == ["2"]
    assert {r[0] for r in decontamination.drop_contaminated(docs, benchmark).select("doc_id").collect()} == {3, 4, 5}
    cut = {r["doc_id"]: r["text"] for r in decontamination.cut_contaminated(docs, benchmark).collect()}
    assert cut == {1: "Before! After.", 2: "a. Quick", 3: item.rsplit(" ", 2)[0], 4: None, 5: ""}
    assert decontamination.find_hits(empty, benchmark).count() == 0
    assert decontamination.find_hits(docs, benchmark.limit(0)).count() == 0


def test_mix_reaches_its_targets(corpus, empty):
    targets, *_ = mixing.plan_mix(corpus, [5, 2, 1], 1.5, seed=4, words_per_shard=500)
    wanted = {r["source"]: r for r in targets.collect()}
    assert sum(r["target"] for r in wanted.values()) == pytest.approx(1.5 * sum(r["source_size"] for r in wanted.values()))
    assert all(r["target"] <= 2 * r["source_size"] for r in wanted.values())
    mixed = mixing.mix_documents(corpus, [5, 2, 1], 1.5, seed=4, words_per_shard=500)
    assert mixed.columns == corpus.columns
    taken = {r[0]: r[1] for r in mixed.groupBy("source").agg(F.sum(mixing.word_count("text"))).collect()}
    for source, row in wanted.items():
        assert taken.get(source, 0) == pytest.approx(row["target"], abs=5)
    again = mixing.mix_documents(corpus, [5, 2, 1], 1.5, seed=4, words_per_shard=500)
    assert sorted(map(str, again.collect())) == sorted(map(str, mixed.collect()))
    assert mixing.mix_documents(empty, [1]).count() == 0


def test_mix_cuts_at_most_one_document_a_source(spark, monkeypatch):
    monkeypatch.setattr(mixing, "LEAST_BLOCKS", 4)
    rng = random.Random(7)
    docs = spark.createDataFrame([(i, sentence(rng, 20 + i % 9), "ab"[i % 2], 0, 1) for i in range(400)], SCHEMA)
    whole = {r["doc_id"]: r["text"] for r in docs.collect()}
    targets = {r["source"]: r["target"] for r in mixing.plan_mix(docs, [5, 2], 0.9, seed=3)[0].collect()}
    mixed = mixing.mix_documents(docs, [5, 2], 0.9, seed=3).collect()
    for source, target in targets.items():
        own = [r for r in mixed if r["source"] == source]
        assert sum(r["text"] != whole[r["doc_id"]] for r in own) <= 1
        assert sum(len(r["text"].split()) for r in own) == pytest.approx(target, abs=1)


def test_token_files_hold_the_whole_text_encoding(spark, corpus, empty, scratch):
    path = token_files.default_tokenizer_file()
    docs = corpus.unionByName(spark.createDataFrame(
        [(900, "It's  naïve—été <|endoftext|> x y ΣΑΣ\n1234", "a", 1, 1)], SCHEMA))
    token_files.write_token_files(docs, f"{scratch}/tokens", path)
    tokenizer, start = Tokenizer.from_file(path), 0
    got = token_files.read_token_files(spark, f"{scratch}/tokens")
    sums = {r["doc_id"]: r["ids_crc32"] for r in token_files.checksums(got).collect()}
    rows = sorted(got.collect(), key=lambda r: r["start"])
    for doc, row in zip(docs.orderBy("doc_id").collect(), rows, strict=True):
        ids = tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert (row["doc_id"], row["start"], row["n_tokens"], row["tokens"]) == (doc["doc_id"], start, len(ids), ids)
        assert sums[doc["doc_id"]] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    token_files.write_token_files(empty, f"{scratch}/none", path)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_tokenizers_that_encode_spaces_keep_them():
    letters = {c: i for i, c in enumerate(sorted(pre_tokenizers.ByteLevel.alphabet()))}
    tokenizer = Tokenizer(models.BPE(letters, []))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    rows = ["two  words\n", "", " é"]
    got = token_files.TextEncoder(tokenizer).encode(rows, 999)
    assert [g.tolist() for g in got] == [tokenizer.encode(t).ids + [999] for t in rows]
    assert token_files.drops_white_space(Tokenizer.from_file(token_files.default_tokenizer_file()))


def test_each_distinct_word_is_encoded_once(monkeypatch):
    tokenizer, asked = Tokenizer.from_file(token_files.default_tokenizer_file()), []
    encoder = token_files.TextEncoder(tokenizer, known_words=300)
    encode_words = encoder._encode_words
    monkeypatch.setattr(encoder, "_encode_words", lambda words: asked.extend(words) or encode_words(words))
    # Made up for the test: control characters like the mark between words, and more words than are remembered.
    rows = [" ".join(f"Word{i}, it's" for i in range(150)), "a\x01b \x01 \x01\x01 Word1, \u0308x\u00a0y", None, " \n", "Word1, it's  <|endoftext|>"]
    more = [" ".join(f"other{i}" for i in range(250))]
    for texts in (rows, rows, more, rows):
        got = encoder.encode(texts, 999)
        assert [g.tolist() for g in got] == [tokenizer.encode(t or "", add_special_tokens=False).ids + [999] for t in texts]
        if texts is not more:
            asked_for_rows = asked[:asked.index("other0")] if "other0" in asked else asked
            assert len(asked_for_rows) == len(set(asked_for_rows))


def test_many_new_words_are_encoded_in_small_portions(monkeypatch):
    tokenizer, asked = Tokenizer.from_file(token_files.default_tokenizer_file()), []
    encoder = token_files.TextEncoder(tokenizer)
    ids = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda rows: asked.append(sum(len(r.split()) for r in rows)) or ids(rows))
    text = " ".join(f"word{i}" for i in range(30_000))
    assert encoder.encode([text], 999)[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [999]
    assert max(asked) <= 10_000


def test_quality_is_learnt_from_positives(spark, empty):
    rng = random.Random(1)
    good = [(i, sentence(rng, 40).capitalize() + ".", "a", 0, 1) for i in range(300)]
    bad = [(1000 + i, " | ".join(sentence(rng, 40).upper().split()), "a", 0, 1) for i in range(100)]
    docs = spark.createDataFrame(good + bad + [(5000, None, None, None, None), (5001, "", "a", 0, 1)], SCHEMA)
    labels = spark.createDataFrame([(i, 1) for i in range(150)], "doc_id long, quality int")
    model = quality.train_quality_model(docs, labels)
    scores = {r[0]: r[1] for r in quality.score_quality(docs, model).collect()}
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    held_out = [scores[i] for i in range(150, 300)]
    assert np.mean([g > b for g in held_out for b in (scores[1000 + i] for i in range(100))]) > 0.98
    assert quality.score_quality(empty, model).count() == 0
    assert quality.train_quality_model(empty, labels).scores(np.zeros((1, quality.FEATURES)))[0] == 0.5


def test_quality_keeps_the_class_mix_of_sampled_labels(spark):
    rng = random.Random(5)
    docs = spark.createDataFrame([(i, sentence(rng, 30), "a", 0, 1) for i in range(700)], SCHEMA)
    # Labels say nothing about these texts, so each score should be the share of good labels.
    labels = spark.createDataFrame([(i, int(i % 7 > 0)) for i in range(700)], "doc_id long, quality int")
    model = quality.train_quality_model(docs, labels, max_trusted=80)
    scores = [r["score"] for r in quality.score_quality(docs, model).collect()]
    assert np.mean(scores) == pytest.approx(6 / 7, abs=0.05)


def test_quality_prior_counts_all_documents(spark, corpus, monkeypatch):
    asked = []
    monkeypatch.setattr(quality, "estimate_prior", lambda trusted, counts: asked.append(counts(np.array([-np.inf, 0.0, np.inf]))) or 0.5)
    labels = corpus.where("doc_id < 20").selectExpr("doc_id", "1 as quality")
    quality.train_quality_model(corpus, labels, max_unlabelled=10)
    assert asked[0][0] == corpus.count() and asked[0][0] > asked[0][1] > asked[0][2] == 0


def test_quality_training_holds_few_copies_of_its_sample(spark):
    rng = random.Random(6)
    docs = spark.createDataFrame([(i, sentence(rng, 12), "a", 0, 1) for i in range(4_000)], SCHEMA)
    labels = docs.selectExpr("doc_id", "cast(doc_id % 4 > 0 as int) as quality")
    tracemalloc.start()
    try:
        quality.train_quality_model(docs, labels)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 5 * 8_000 * quality.FEATURES * 4  # 8,000 vectors of 4-byte numbers


def test_toxicity_finds_listed_and_learnt_words(spark, empty):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(600):
        text, toxic = sentence(rng, 40), i % 5 == 0
        if toxic:  # a word list knows the first, only labels know the second
            text += " you pathetic idiot" if i % 2 else f" zorg{rng.choice('abcdef')}ling zorgo"
        rows.append((i, text, "a", 0, 1))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows + [(5000, None, None, None, None), (5001, "", "a", 0, 1)], SCHEMA)
    known = spark.createDataFrame([r for r in labels if r[0] < 400], "doc_id long, toxic int")
    scores = {r[0]: r[1] for r in toxicity.score_toxicity(docs, known).collect()}
    assert len(scores) == 602
    assert np.mean([(scores[i] >= 0.7) == bool(t) for i, t in labels if i >= 400]) > 0.97
    assert scores[5000] == scores[5001] < 0.3
    assert toxicity.score_toxicity(empty, known).count() == 0


def test_toxicity_is_calibrated_on_labelled_texts(spark, monkeypatch):
    rng, seen = random.Random(9), []
    docs = spark.createDataFrame([(i, sentence(rng, 10) + " you idiot" * (i % 2), "a", 0, 1) for i in range(1_000)], SCHEMA)
    monkeypatch.setattr(toxicity, "fit_calibration", lambda logit, label: seen.extend(label) or (1.0, 0.0))
    known = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    toxicity.score_toxicity(docs, known, max_training=50)
    assert sorted(seen) == [0.0] * 20 + [1.0] * 20


def test_texts_like_the_target_score_lower(spark, empty):
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, sentence(rng, 50) if i % 2 else "seven small ships sail south " * 10, "a", 0, 1)
                                  for i in range(200)] + [(900, None, None, None, None)], SCHEMA)
    scores = {r["doc_id"]: r for r in lm_scoring.score_against_target(docs, docs.where("doc_id < 80 and doc_id % 2 = 1")).collect()}
    assert max(scores[i]["score"] for i in range(81, 200, 2)) < min(scores[i]["score"] for i in range(80, 200, 2))
    assert scores[900]["score"] is None and scores[900]["n_tokens"] == 0
    assert lm_scoring.score_against_target(empty, docs).count() == 0


def test_losses_count_every_word_and_bigram(spark, corpus, monkeypatch):
    monkeypatch.setattr(lm_scoring, "PIECE_TOKENS", 900)
    # More distinct words than would fit a table of 65,536; the rarest come last.
    many = " ".join(f"{w} {w}" for w in (f"w{i}" for i in range(70_000))) + " rare1 rare2 rare1 rare2"
    docs = corpus.unionByName(spark.createDataFrame([(900, many, "a", 0, 1), (901, "rare1 rare2", "a", 0, 1), (901, "rare2 rare1", "a", 0, 1)], SCHEMA))
    rows = [(r["doc_id"], lm_scoring.tokens(r["text"] or "")) for r in docs.collect()]
    expected = {i: [] for i, _ in rows}
    models = []
    for chosen in ([t for i, t in rows if i % 3 == 0], [t for _, t in rows]):
        models.append((Counter(w for t in chosen for w in t), Counter(p for t in chosen for p in zip([None, *t], t)), sum(map(bool, chosen))))
    vocabulary = len(models[1][0])
    for i, t in rows:
        losses = []
        for words, pairs, started in models:
            total = sum(words.values())
            losses.append(np.mean([-math.log((pairs[b, w] + 2 * (words[w] + 0.5) / (total + 0.5 * vocabulary))
                                             / ((started if b is None else words[b]) + 2)) for b, w in zip([None, *t], t)]) if t else None)
        expected[i].append((len(t), *losses))
    got = {i: [] for i in expected}
    for r in lm_scoring.score_against_target(docs, docs.where("doc_id % 3 = 0")).collect():
        got[r["doc_id"]].append((r["n_tokens"], r["target_loss"], r["corpus_loss"]))
    order = lambda found: sorted(found, key=str)
    for i in expected:
        for a, b in zip(order(got[i]), order(expected[i]), strict=True):
            assert a == pytest.approx(b)


def test_scoring_stores_less_than_the_texts(spark, monkeypatch):
    stored, write = [], lm_scoring.write_and_reread

    def weighed(df, name):
        out = write(df, name)
        size = sum(F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in out.dtypes if kind == "binary")
        stored.append(out.agg(F.sum(size)).first()[0])
        return out

    monkeypatch.setattr(lm_scoring, "write_and_reread", weighed)
    rng = random.Random(4)
    rows = [(i, " ".join(f"w{int(rng.paretovariate(0.5)) % 20_000}" for _ in range(2_000))) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert lm_scoring.score_against_target(docs, docs.where("doc_id < 50")).count() == 100
    assert 0 < sum(stored) < sum(len(t) for _, t in rows)


# Usual licence headers, wrapped as in source files.
WRAPPED = {
    "gpl": """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.""",
    "mpl": """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at http://mozilla.org/MPL/2.0/. */""",
    "apache": """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
# See the License for the specific language governing permissions and
# limitations under the License.""",
}


def test_license_notices(spark, empty):
    rng = random.Random(6)
    said = {100: ("text.\nReleased under the MIT License.\nmore", ["mit"]), 101: ("LICENSED under the apache license version 2.0", ["apache"]),
            102: ("a fishing license is required here", []), 103: (None, []), 104: ("", []),
            105: ("Licensed under the ISC License.", ["isc"]), 106: ("Released under the Zlib License.", ["zlib"]),
            107: ("Licensed under the Sleepycat License.", []), 108: (f"{sentence(rng, 30)}\nReleased under the MIT License.", ["mit"]),
            109: (f"{sentence(rng, 5_000)} Licensed under the MIT License {sentence(rng, 5_000)}", ["mit"]),
            110: ("Released under the MIT License.\n" * 2, ["mit", "mit"]),
            **{200 + i: (f"{sentence(rng, 20)}\n\n{text}\n\n{sentence(rng, 20)}", [family]) for i, (family, text) in enumerate(WRAPPED.items())}}
    rows = [(i, f"{sentence(rng, 20)}.\n{sentence(rng, 9)}", "a", 0, 1) for i in range(80)]
    found = {}
    for r in licenses.find_notices(spark.createDataFrame(rows + [(i, t, "a", 0, 1) for i, (t, _) in said.items()], SCHEMA)).collect():
        found.setdefault(r["doc_id"], []).append(r["family"])
    assert found == {i: families for i, (_, families) in said.items() if families}
    assert licenses.find_notices(empty).count() == 0


def test_every_notice_teaches_the_classifier(spark):
    # Made-up texts, each with a word of its own beside the notice.
    docs = spark.range(9_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("word"), "id", F.lit(" Released under the MIT License.")).alias("text"))
    around = licenses.surroundings(licenses.candidates(docs))
    assert around.select(F.explode("around").alias("term")).where("term rlike '^word[0-9]+$'").distinct().count() == 9_000


def test_every_wording_has_a_word_of_notices(spark):
    assert licenses._templates(spark).where(~F.col("template").rlike(licenses.NOTICE) & (F.col("family") != licenses.UNKNOWN)).count() == 0


def test_patterns_equal_plain_regular_expressions():
    rng = random.Random(8)
    plain = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")
    for _ in range(3_000):
        text = "".join(rng.choice(["@", ".", "-", " ", "+", "(", ")", "a", "é", "1", "22", "4111111111111111", "a@b.c"]) for _ in range(25))
        expected = sorted((m.start(), kind, m.end()) for kind, p in enumerate(plain) for m in re.finditer(p, text)
                          if personal_data.is_valid(kind, m[0]))
        assert personal_data.pattern_spans(text) == expected
    assert personal_data.pattern_spans("a" * 200_000 + "1" * 200_000) == []


def test_tagger_gradient_and_added_spans(spark, corpus):
    rng = np.random.default_rng(0)
    small, chars, tags = Tagger(tags=3, hidden=3), rng.integers(0, 20, (4, 6)), rng.integers(0, 3, (4, 6))
    _, grads = small.gradients(chars, tags)
    for name, weights in small.weights.items():
        at = np.unravel_index(np.abs(grads[name]).argmax(), weights.shape)
        losses = []
        for step in (1e-5, -2e-5):
            weights[at] += step
            losses.append(small.gradients(chars, tags)[0])
        weights[at] += 1e-5
        assert (losses[0] - losses[1]) / 2e-5 == pytest.approx(grads[name][at], rel=1e-3)
    # Invented contact details; the first lacks the country code that the pattern wants.
    rows = [(1, "call me at (212) 555-0143 after noon please", "a", 0, 1), (2, None, None, None, None), (3, "nothing here", "a", 0, 1),
            (4, "x" * 50_000 + " write to jo@example.org now", "a", 0, 1)]
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(
        spark.createDataFrame(rows, SCHEMA), personal_data.train_tagger(corpus)).collect()}
    assert found[1]["pattern_spans"] == [] and [tuple(s) for s in found[1]["spans"]] == [(11, "phone", 25)]
    assert found[2]["spans"] == found[3]["spans"] == []
    assert [tuple(s) for s in found[4]["spans"]] == [(50_010, "email", 50_024)]


def test_tagged_spans_are_found_whole_wherever_they_lie():
    class Marks:
        """Tags each run of a and @ as an e-mail address, as far as a window shows it."""

        def decode(self, chars):
            inside = np.isin(chars, personal_data.char_classes("a@"))
            begins = inside & ~np.pad(inside, ((0, 0), (1, 0)), constant_values=True)[:, :-1]
            return np.where(begins, 1, np.where(inside, 2, 0))

    for length in (20, 50, 62, 90, 300):
        for start in range(1, 60):
            text = " " * start + "a" * (length - 1) + "@" + " " * 150
            assert personal_data.tagged_spans(["", text], Marks()) == [[], [(start, 0, start + length)]]


def test_misread_addresses_are_no_personal_data():
    long_parts = "0" * 5_000 + "1.2.3.4"
    for piece, n in (("1..2.3", 0), ("1.2.3.a", 0), ("1.2.3.²", 0), ("1.2.3", 0), ("1.2.3.256", 0), ("1.2.3.4", 1), (long_parts, 1)):
        assert len(personal_data.reconcile(f"at {piece} ", [], [(3, 1, 3 + len(piece))])) == n
    assert personal_data.pattern_spans(long_parts) == [(0, 1, len(long_parts))]
