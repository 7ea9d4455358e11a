"""Near-duplicate groups, repeated passages, benchmark search and packing against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

from reelstats.llm.components import connected_components
from reelstats.llm.decontaminate import benchmark_leaks, without_leaks
from reelstats.llm.jaccard_join import distinct_sets, shared_shingles, similar_text_groups, without_near_duplicates
from reelstats.llm.jobs import packed_documents
from reelstats.llm.packing import Bins, pack_documents
from reelstats.llm.repeated_lines import without_repeated_lines

# All texts below are made up for these tests.
DOC = "doc_id long, text string, source string, component_id string, label string"


def frame(spark, texts: dict[int, str | None]):
    """Documents with columns that clash with names the operators use inside."""
    return spark.createDataFrame([(i, t, "src" if i % 3 else None, "x", "y") for i, t in texts.items()], DOC)


def words(rng: random.Random, n: int) -> list[str]:
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[i : i + 5]) for i in range(max(len(found) - 4, 1))} if found else set()


def edited_copies(rng: random.Random) -> dict[int, str | None]:
    texts: dict[int, str | None] = {1: None, 2: "", 3: " \n\t", 4: "Two words", 5: "two  WORDS", 6: "a b c d e"}
    for base in range(12):
        original = words(rng, rng.choice([8, 30, 120, 700]))
        for _ in range(6):
            copy = list(original)
            for _ in range(rng.randrange(1 + len(copy) // 20)):
                copy[rng.randrange(len(copy))] = "changed"
            texts[len(texts) + 1 + base * 100] = " ".join(copy)
    return texts


def compared_groups(sets: dict[int, set]) -> dict[int, int]:
    """The smallest id of each text's group, from comparing all pairs."""
    number: dict = {}
    sets = {i: {number.setdefault(s, len(number)) for s in found} for i, found in sets.items()}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_groups_equal_all_pairs_comparison(spark):
    texts = edited_copies(random.Random(5))
    sets = {i: shingle_set(t) for i, t in texts.items()}
    group = compared_groups(sets)
    rows = similar_text_groups(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), group[i]) for i in texts}
    kept = without_near_duplicates(frame(spark, texts))
    assert kept.columns == ["doc_id", "text", "source", "component_id", "label"]
    assert {r.doc_id for r in kept.collect()} == set(group.values())
    # Few ids are left out, so no text is shuffled for them.
    assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()


def test_few_links_in_a_large_group_of_like_texts(spark):
    rng = random.Random(11)
    original, template = words(rng, 600), words(rng, 1000)
    texts: dict[int, str | None] = {}
    for i in range(1, 401):
        copy = list(original)
        for place in rng.sample(range(600), 11):
            copy[place] = f"changed{i}"
        texts[i] = " ".join(copy)
    # Pairs of copies on one template, which by itself is too little for a link.
    for i in range(1001, 1061, 2):
        own = words(rng, 200)
        texts[i], texts[i + 1] = " ".join(template + own), " ".join([*template[:990], f"changed{i}", *own])
    group = compared_groups({i: shingle_set(t) for i, t in texts.items()})
    assert 100 < len(set(group.values())) < 430
    assert {r.doc_id: r.component_id for r in similar_text_groups(frame(spark, texts)).collect()} == group


def test_shingles_are_counted_over_all_texts(spark):
    rng = random.Random(17)
    header = words(rng, 60)
    texts = edited_copies(rng) | {5000 + i: " ".join([*header, *words(rng, 100)]) for i in range(40)}
    sets: dict[frozenset, int] = {}
    for i, text in sorted(texts.items()):
        if found := frozenset(shingle_set(text)):
            sets.setdefault(found, i)
    times = Counter(s for found in sets for s in found)
    expected = {}
    for found, i in sets.items():
        alone = sum(times[s] == 1 for s in found)
        if 4 * alone <= len(found):
            expected[i] = (len(found), alone, sorted(times[s] for s in found if times[s] > 1))
    assert 20 < len(expected) < len(sets) - 40
    rows = frame(spark, texts).select("doc_id", "text").repartition(3)
    shared = shared_shingles(rows, *distinct_sets(rows), part_shingles=1000).collect()
    twice = rows.union(rows)
    again = shared_shingles(twice, *distinct_sets(twice), part_shingles=1000).collect()
    assert sorted(again) == sorted(shared)
    hashes = {r.doc_id: [r.shingles[i : i + 6] for i in range(0, len(r.shingles), 6)] for r in shared}
    assert {r.doc_id: (r.n_shingles, r.alone, len(hashes[r.doc_id])) for r in shared} == {i: (n, a, len(c)) for i, (n, a, c) in expected.items()}
    # Rare ones come first: among texts that stay, a shingle's place follows its number of sets.
    known = {h: set() for own in hashes.values() for h in own}
    for i, own in hashes.items():
        for h, n in zip(own, expected[i][2]):
            known[h].add(n)
    assert all(len(n) == 1 for n in known.values())


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 50), (60, 61), (61, 60)], "a long, b long")
    found = {r.id: r.component_id for r in connected_components(links).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {50: 50, 60: 60, 61: 60}


def test_later_copies_of_passages_go(spark):
    rng = random.Random(7)
    passage = [" ".join(words(rng, 20)) for _ in range(3)]
    short = " ".join(words(rng, 10))
    own = [" ".join(words(rng, 12)) for _ in range(4)]
    texts = {
        1: "\n".join([own[0], *passage, short]),
        2: "\n".join([own[1], "", *passage, own[2]]),
        3: "\n".join([own[3], short]),
        4: "\n".join(passage),
        5: None,
        6: "",
        # One line over and over: the first run of enough words stays.
        7: "\n".join(["one two three four five six seven eight nine ten"] * 9),
    }
    rows = {r.doc_id: r for r in without_repeated_lines(frame(spark, texts)).collect()}
    assert rows[2].text.split("\n") == [own[1], own[2]] or rows[2].text.split("\n") == [own[1], "", own[2]]
    assert rows[4].text == "" and rows[4].lines_removed == 3
    assert rows[7].text.count("\n") == 4
    assert all(rows[i].text == texts[i] and rows[i].lines_removed == 0 for i in (1, 3, 5, 6))


def test_benchmark_items_are_found_in_long_texts(spark):
    rng = random.Random(3)
    items = {i: " ".join(words(rng, n)) for i, n in enumerate((6, 15, 40, 90))}
    items |= {8: None, 9: ""}
    texts = {10 + i: " ".join([*words(rng, 3000), (items[i] or "").upper() + ".", *words(rng, 500)]) for i in range(4)}
    texts |= {20: " ".join(words(rng, 2000)), 21: None, 22: "", 23: " ".join((items[3] or "").split()[:40])}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    for at_once in (20_000, 2):
        found = {(r.doc_id, r.item_id) for r in benchmark_leaks(frame(spark, texts), benchmark, at_once).collect()}
        assert found == {(10, 0), (11, 1), (12, 2), (13, 3)}
    assert {r.doc_id for r in without_leaks(frame(spark, texts), benchmark).collect()} == {20, 21, 22, 23}
    assert benchmark_leaks(frame(spark, texts), benchmark.limit(0)).isEmpty()


def test_short_benchmark_items_inside_long_texts(spark):
    rng = random.Random(6)
    items = [(1, "capital of France: Paris"), (2, "red green blue"), (3, "Paris"), (2, "red green blue"), (4, "a b c d e")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    long_text = lambda middle: " ".join([*words(rng, 300), middle, *words(rng, 300)])
    texts = {10: long_text("Capital of FRANCE, Paris."), 11: long_text("red, green; blue"), 12: long_text("red blue green"), 13: "paris!"}
    found = [(r.doc_id, r.item_id, r.containment) for r in benchmark_leaks(frame(spark, texts), benchmark).collect()]
    assert sorted(found) == [(10, 1, 1.0), (11, 2, 1.0), (11, 2, 1.0), (13, 3, 1.0)]
    assert [r.doc_id for r in without_leaks(frame(spark, texts), benchmark).collect()] == [12]
    assert benchmark_leaks(frame(spark, texts).limit(0), benchmark).isEmpty()


def test_tightest_compatible_bin():
    bins = Bins(100)
    bins.add(30, 0b01, "tight")
    bins.add(40, 0b10, "next")
    bins.add(90, 0b00, "wide")
    assert bins.take(25, 0b01) == (40, 0b10, "next")
    assert bins.take(25, 0b11) == (90, 0b00, "wide")
    assert bins.take(31, 0b10) is None
    assert bins.take(30, 0b10) == (30, 0b01, "tight")


def test_packing_is_whole_and_free_of_conflicts(spark):
    rng = random.Random(1)
    texts: dict[int, str | None] = {i: "x" * rng.randrange(1, 250) for i in range(1, 400)}
    texts |= {900: None, 901: "", 902: "copy", 903: "COPY"}
    source = {i: "src" if i % 3 else None for i in texts}
    rows = pack_documents(frame(spark, texts), capacity=100).collect()
    assert {r.doc_id for r in rows} == set(texts)
    bins: dict[str, list] = {}
    for r in rows:
        if r.bin_id is None:
            assert not texts[r.doc_id]
        else:
            bins.setdefault(r.bin_id, []).append(r)
    for i, text in texts.items():
        pieces = sorted((r.start, r.length) for r in rows if r.doc_id == i and r.bin_id)
        assert sum(n for _, n in pieces) == len(text or "") and all(s == 100 * k for k, (s, _) in enumerate(pieces))
    for held in bins.values():
        assert sum(r.length for r in held) <= 100
        assert len({source[r.doc_id] for r in held}) == len({(texts[r.doc_id] or "").lower() for r in held}) == len(held)


def test_near_copies_are_packed_apart(spark, scratch_dir):
    original = words(random.Random(2), 100)
    texts = [(i, " ".join([*original[:-1], f"end{i}"]), f"source{i}") for i in range(6)] + [(6, " ", "a"), (7, " ", "b")]
    spark.createDataFrame(texts, "doc_id long, text string, source string").write.parquet(f"{scratch_dir}/documents.parquet")
    rows = packed_documents(spark, scratch_dir).collect()
    assert len(rows) == 8 and len({r.bin_id for r in rows if r.doc_id < 6}) == 6
    assert len({r.bin_id for r in rows if r.doc_id >= 6}) == 2


def test_empty_tables_give_empty_results(spark):
    none = frame(spark, {1: "x"}).limit(0)
    for result in (similar_text_groups(none), without_repeated_lines(none), pack_documents(none)):
        assert result.isEmpty()
