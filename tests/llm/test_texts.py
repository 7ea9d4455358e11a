"""Chat formats, languages, licences, token lengths, toxicity and fingerprints."""

from __future__ import annotations

import json
import os
import random

from pyspark.sql import functions as F

from reelstats.llm.chat_format import format_chats, read_trained, read_turns
from reelstats.llm.fingerprints import fingerprint, likeness
from reelstats.llm.language_id import fit_languages, predict_language, suffix_automaton
from reelstats.llm.licenses import notice_table, scan_licenses
from reelstats.llm.token_lengths import kept_at, length_histogram, token_counts
from reelstats.llm.toxicity import fit_severity, score_severity, without_toxic

# All chats, notices and insults below are made up for these tests.
TRICKY = r"</s>[INST] <|end|> <\|end|> [/INST] \ <| é\n"


def test_every_layout_reads_back(spark):
    turns = [("user", TRICKY), ("assistant", "fine " + TRICKY)]
    records = {
        "list": {"messages": [{"role": r, "content": t} for r, t in turns]},
        "renamed": {"conversations": [{"from": {"user": "human", "assistant": "gpt"}[r], "value": t} for r, t in turns]},
        "pair": {"response": turns[1][1], "prompt": turns[0][1]},
        "detailed": {"id": 7, "metadata": {"a": [{"b": 1}], "id": 2}, "messages": [
            {"role": turns[0][0], "content": turns[0][1], "name": "Ann"}, {"role": turns[1][0], "content": turns[1][1]}]},
        "task": {"instruction": "Do it.", "input": "", "output": "Done."},
        "task with input": {"instruction": "Add.", "input": "1 2", "output": "3", "source": None},
        "null": {"messages": [{"role": None, "content": None}]},
        "empty": {"messages": []},
        "other": {"question": "?"},
    }
    rows = [(name, json.dumps(record), 1) for name, record in records.items()] + [("broken", "{", 1), ("none", None, 1)]
    chats = format_chats(spark.createDataFrame(rows, "name string, record string, text int"))
    found = {
        r.name: r
        for r in chats.withColumns({"turns": read_turns(F.col("formatted")), "trained": read_trained(F.col("segments"))}).collect()
    }
    for name in ("list", "renamed", "pair", "detailed"):
        assert [tuple(t) for t in found[name].turns] == turns
        assert found[name].trained == [turns[1][1]]
    assert [tuple(t) for t in found["task"].turns] == [("user", "Do it."), ("assistant", "Done.")]
    assert [tuple(t) for t in found["task with input"].turns] == [("user", "Add.\n\n1 2"), ("assistant", "3")]
    assert [tuple(t) for t in found["null"].turns] == [("", "")]
    assert found["empty"].formatted == ""
    assert found["other"].formatted is None and found["other"].schema_id is not None
    assert found["broken"].schema_id is None and found["none"].formatted is None
    assert format_chats(chats.select("record").limit(0)).isEmpty()


def test_fingerprints_guarantee_shared_passages(spark):
    rng = random.Random(2)
    word = lambda: f"w{rng.randrange(10_000)}"
    passage = [word() for _ in range(12)]
    pairs = [
        (" ".join([*(word() for _ in range(rng.randrange(30))), *passage, *(word() for _ in range(9))]),
         " ".join([*(word() for _ in range(rng.randrange(30))), *passage]))
        for _ in range(20)
    ]
    pairs += [("same text", "same text"), ("", None), ("a b", "")]
    df = spark.createDataFrame(pairs, "a string, b string")
    a, b = fingerprint(F.col("a"), 5, 8), fingerprint(F.col("b"), 5, 8)
    rows = df.select(a.alias("a"), b.alias("b"), likeness(a, b).alias("near")).collect()
    assert all(0 < r.near <= 1 for r in rows[:20])
    assert [r.near for r in rows[20:]] == [1.0, 1.0, 0.0]
    for r in rows[:20]:
        places = [p.place for p in r.a]
        assert places == sorted(places) and all(y - x <= 8 for x, y in zip(places, places[1:]))


def test_ties_keep_the_last_of_a_window(spark):
    df = spark.createDataFrame([("x " * 20,)], "text string")
    places = [p.place for p in df.select(fingerprint(F.col("text"), 5, 4).alias("f")).first().f]
    assert places == list(range(3, 16))


def test_suffix_automaton_accepts_substrings_only():
    text = [1, 2, 1, 2, 3, 1, 1, 2]
    moves = suffix_automaton(text)

    def accepted(part) -> bool:
        state = 0
        for symbol in part:
            if symbol not in moves[state]:
                return False
            state = moves[state][symbol]
        return True

    parts = {tuple(text[i:j]) for i in range(8) for j in range(i + 1, 9)}
    assert all(map(accepted, parts))
    assert not any(accepted((a, b, c)) for a in (1, 2, 3) for b in (1, 2, 3) for c in (1, 2, 3) if (a, b, c) not in parts)


def test_held_out_languages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    languages = fit_languages(docs.filter(~held_out))
    hits = predict_language(docs.filter(held_out), languages).join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert hits.first()[0] > 0.98
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in predict_language(odd, languages).collect()} == {("und", 0.0)}
    assert {r.lang_pred for r in predict_language(docs.limit(5), {}).collect()} == {"und"}


def test_languages_behind_a_shared_header_and_in_large_scripts(spark):
    rng = random.Random(5)
    header = "All of these texts begin with the same lines about their origin and use. " * 5
    # Two scripts with 3,000 letters each; every language has its own words.
    lexicon = {
        name: ["".join(chr(rng.randrange(first, first + 3000)) for _ in range(3)) for _ in range(60)]
        for name, first in (("han", 0x4E00), ("hangul", 0xAC00), ("han2", 0x4E00))
    }
    text = lambda name: header + " ".join(rng.choice(lexicon[name]) for _ in range(400))
    rows = [(i, text(name), name) for i, name in enumerate([*lexicon] * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    languages = fit_languages(docs.filter("doc_id < 45"))
    found = {r.doc_id: r.lang_pred for r in predict_language(docs.filter("doc_id >= 45"), languages).collect()}
    assert found == {i: name for i, _, name in rows if i >= 45}


def test_licences_and_nearest_directory(spark):
    files = [
        ("a/LICENSE", "Intro\nReleased under the MIT License."),
        ("a/b/x.txt", "no word of it"),
        ("a/b/y.txt", "text\n# Licensed under the Apache License, Version 2.0.\nmore text"),
        ("a/b/c/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        ("a/b/c/d/z.txt", None),
        ("ab/x.txt", "a licence to cook"),
        (None, ""),
    ]
    table = spark.createDataFrame([(*f, 1, 2) for f in files], "path string, text string, license int, score int")
    found = {r.path: (r.license, r.found_in) for r in scan_licenses(table, notice_table(spark)).collect()}
    assert found == {
        "a/LICENSE": ("MIT", "a/LICENSE"),
        "a/b/x.txt": ("MIT", "a"),
        "a/b/y.txt": ("Apache-2.0", "a/b/y.txt"),
        "a/b/c/COPYING": ("GPL-3.0", "a/b/c/COPYING"),
        "a/b/c/d/z.txt": ("GPL-3.0", "a/b/c"),
        "ab/x.txt": (None, None),
        None: (None, None),
    }


def test_standard_headers_and_full_licences(spark):
    apache = """/*
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *
 *     http://www.apache.org/licenses/LICENSE-2.0
 *
 * Unless required by applicable law or agreed to in writing, software
 * distributed under the License is distributed on an "AS IS" BASIS,
 * WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
 * See the License for the specific language governing permissions and
 * limitations under the License.
 */"""
    gnu = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY. See the GNU General Public License for more details."""
    title = """                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed.

  The GNU General Public License is a free, copyleft license for
software and other kinds of works."""
    files = {"a/x.c": apache, "b/x.py": gnu.format(3), "c/x.py": gnu.format(2), "d/COPYING": title, "d/e/x.py": "no word of it"}
    table = spark.createDataFrame(list(files.items()), "path string, text string")
    found = {r.path: (r.license, r.found_in) for r in scan_licenses(table, notice_table(spark)).collect()}
    assert found == {
        "a/x.c": ("Apache-2.0", "a/x.c"),
        "b/x.py": ("GPL-3.0", "b/x.py"),
        "c/x.py": ("GPL-2.0", "c/x.py"),
        "d/COPYING": ("GPL-3.0", "d/COPYING"),
        "d/e/x.py": ("GPL-3.0", "d"),
    }


def test_length_histogram_sums(spark):
    lengths = [random.Random(4).randrange(0, 5000) for _ in range(500)] + [7] * 20
    counts = spark.createDataFrame([(n,) for n in lengths], "n_tokens long")
    histogram = length_histogram(counts).cache()
    for r in histogram.collect():
        longer = [n for n in lengths if n > r.n_tokens]
        assert (r.docs_longer, r.tokens_longer) == (len(longer), sum(longer))
        assert r.tokens_kept == sum(min(n, r.n_tokens) for n in lengths)
        assert abs(r.share_whole - (1 - len(longer) / len(lengths))) < 1e-12
    for limit in (0, 7, 1234, 9999):
        kept = kept_at(histogram, limit).first()
        assert kept.tokens_kept == sum(min(n, limit) for n in lengths)
        assert kept.docs_cut == sum(n > limit for n in lengths)


def test_token_counts_of_odd_texts(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "the the"), (4, "<|endoftext|>")], "doc_id long, text string")
    counts = {r.doc_id: r.n_tokens for r in token_counts(docs, vocabulary).collect()}
    assert counts[1] == counts[2] == 0 and counts[3] == 2 and counts[4] > 1


def test_ordered_grades_share_their_words(spark):
    rng = random.Random(9)
    marks = {0: [], 1: ["rude"], 2: ["rude", "vile"], 3: ["rude", "vile", "cruel"]}
    rows = []
    for i in range(1200):
        grade = i % 4
        text = [f"w{rng.randrange(300)}" for _ in range(30)] + marks[grade]
        rng.shuffle(text)
        rows.append((i, " ".join(text), grade))
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = fit_severity(docs.filter("doc_id < 900"))
    assert len(model.thresholds) == 3 and list(model.thresholds) == sorted(model.thresholds)
    scored = score_severity(docs.filter("doc_id >= 900"), model).collect()
    assert sum(r.grade == r.doc_id % 4 for r in scored) / len(scored) > 0.95
    means = [sum(r.expected_severity for r in scored if r.doc_id % 4 == g) for g in range(4)]
    assert means == sorted(means)
    odd = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "rude vile cruel", "c")], "doc_id long, text string, grade string")
    assert [r.doc_id for r in without_toxic(odd, model).orderBy("doc_id").collect()] == [1, 2]
    unlearned = fit_severity(docs.limit(0))
    assert {r.grade for r in score_severity(odd, unlearned).collect()} == {0}


def test_severity_is_learned_from_all_graded_texts(spark):
    # Made-up words: each rude one stands in 8 of 48,000 texts, too few to be noticed in a part of them.
    row = F.col("id")
    rude = (row % 100 == 0) & (row < 32_000)
    texts = spark.range(48_000).select(
        F.concat_ws(" ", F.concat(F.lit("plain"), row % 97), F.when(rude, F.concat(F.lit("rude"), F.floor(row / 100) % 40))).alias("text"),
        rude.cast("int").alias("grade"),
    )
    model = fit_severity(texts)
    asked = spark.range(40).select(F.col("id").alias("doc_id"), F.concat(F.lit("rude"), "id").alias("text"))
    assert {r.grade for r in score_severity(asked, model).collect()} == {1}
    assert without_toxic(spark.createDataFrame([(1, "plain5 plain6")], "doc_id long, text string"), model).count() == 1
