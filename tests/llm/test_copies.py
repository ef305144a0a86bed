"""Near-copies and repeated passages against brute force. All texts are made up."""

import random
import re
import time
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest

from tradelens.llm.components import connected_components
from tradelens.llm.near_copies import keep_one_of_each_group, near_copy_groups
from tradelens.llm.passages import _entries, remove_repeated_passages, repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_groups(rows, percent):
    sets, low = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and low[a] != low[b]:
                    low[a] = low[b] = min(low[a], low[b])
                    changed = True
    return {i: (len(sets[i]), low[i]) for i in sets}


@pytest.fixture
def copies(prose):
    random.seed(5)
    rows = [(i, prose(i)) for i in range(10)]
    for n in range(40):  # copies of two texts with a few words changed, so that some pairs lie around the threshold
        words = prose(n % 2).split()
        for _ in range(n % 5):
            words[random.randrange(len(words))] = f"new{n}"
        rows.append((100 + n, " ".join(words)))
    return rows + [(200, None), (201, ""), (202, " \t\n"), (203, "Two words"), (204, "two  WORDS"), (205, prose(3, 30_000)), (206, prose(3, 30_000) + " end")]


def test_groups_equal_brute_force(frame, copies):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copy_groups(frame(copies), 85).collect()}
    assert got == brute_groups(copies, 85)


@pytest.mark.parametrize("operator", [keep_one_of_each_group, remove_repeated_passages])
def test_finished_steps_leave_no_shuffle_files(spark, frame, copies, operator):
    folders = list(spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString())
    shuffled = lambda: {path.name for folder in folders for path in Path(folder).glob("*/shuffle_*")}
    before = shuffled()
    result = operator(frame(copies))
    until = time.monotonic() + 20  # Spark removes them in the background
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffled() - before
    assert result.count()


def test_one_of_each_group_stays_with_all_columns(frame, copies):
    docs = frame([*copies, (None, "no id")])
    kept = keep_one_of_each_group(docs, 85)
    assert kept.columns == docs.columns
    want = [i for i, (_, low) in brute_groups(copies, 85).items() if i == low]
    assert sorted((r["doc_id"] for r in kept.collect()), key=lambda i: (i is None, i)) == [*sorted(want), None]


def test_empty_table(frame):
    assert near_copy_groups(frame([])).count() == 0
    assert repeated_passages(frame([])).count() == 0


def test_components_of_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 90), (90, 100), (95, 95), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {90: 90, 100: 90, 95: 95}


def test_passages_are_found_inside_other_text_and_cut(frame, prose):
    passage = prose(50, 60)
    rows = [(1, f"{prose(1)} {passage}\n{prose(2)}"), (2, f"{prose(3)}\n{prose(4)} {passage.upper()} {prose(5)}"), (3, prose(6)),
            (4, passage), (5, None), (6, ""), (7, f"{prose(7)} {prose(50, 30)}"), (8, prose(8, 20_000) + " " + passage)]
    found = repeated_passages(frame(rows)).collect()
    assert {r["doc_id"] for r in found} == {2, 4, 8} and all(r["component_id"] == 1 for r in found)
    inside = next(r for r in found if r["doc_id"] == 2)
    assert (inside["first_word"], inside["end_word"]) == (160, 220)
    cut = {r["doc_id"]: r["text"] for r in remove_repeated_passages(frame(rows)).collect()}
    assert cut == {1: rows[0][1], 2: f"{prose(3)}\n{prose(4)}  {prose(5)}", 3: rows[2][1], 5: None, 6: "", 7: rows[6][1], 8: prose(8, 20_000) + " "}


def test_passages_beside_texts_shorter_than_a_shingle(frame, prose):
    for words in range(1, 6):
        rows = [(1, prose(1)), (2, f"{prose(2)} {prose(1)}"), (3, prose(3, words))]
        assert {(r["doc_id"], r["copy_of"]) for r in repeated_passages(frame(rows).coalesce(1)).collect()} == {(2, 1)}


def test_all_changed_passages_in_another_order_are_found(frame, prose):
    parts = [prose(300 + i, 50).split() for i in range(30)]
    spread = " ".join(f"{' '.join(words)} {prose(500 + i, 200)}" for i, words in enumerate(reversed(parts)))
    for words in parts:
        words[25] = "changed"
    found = repeated_passages(frame([(1, spread), (2, " ".join(" ".join(words) for words in parts))])).collect()
    covered = {k for r in found for k in range(r["first_word"], r["end_word"])}
    assert {r["doc_id"] for r in found} == {2} and covered == set(range(30 * 50))


def test_passages_with_a_changed_word_are_found(frame, prose):
    rows = []
    for i in range(100):
        words = prose(300 + i, 50).split()
        rows.append((i, f"{prose(500 + i)} {' '.join(words)} {prose(700 + i)}"))
        words[i % 50] = "changed"
        rows.append((1000 + i, f"{prose(900 + i)} {' '.join(words)} {prose(1100 + i)}"))
    assert {(r["doc_id"], r["copy_of"]) for r in repeated_passages(frame(rows)).collect()} == {(1000 + i, i) for i in range(100)}


def test_passages_are_found_where_a_third_document_quotes_a_part(frame, prose):
    rows = []
    for i in range(0, 60, 3):
        words = prose(300 + i, 50).split()
        rows += [(i, f"{prose(500 + i)} {' '.join(words[5:45])} {prose(700 + i)}"), *((i + k, f"{prose(900 + i + k)} {' '.join(words)} {prose(1100 + i + k)}") for k in (1, 2))]
    found = repeated_passages(frame(rows)).collect()
    assert {(r["doc_id"], r["copy_of"], r["first_word"], r["end_word"]) for r in found} == {(i + 2, i + 1, 80, 130) for i in range(0, 60, 3)}


def test_passages_are_found_that_the_first_document_has_in_part(frame, prose):
    """The first of three documents has 40 or 50 words of what the second has; the third shares 50 with the second only."""
    rows, want = [], set()
    for i in range(0, 120, 3):
        lacks = 15 if i % 2 else 5
        words = prose(300 + i, 55).split()
        rows += [(i, f"{prose(500 + i)} {' '.join(words[lacks:])} {prose(700 + i)}"), (i + 1, f"{prose(800 + i)} {' '.join(words)} {prose(900 + i)}"),
                 (i + 2, f"{prose(1000 + i)} {' '.join(words[:50])} {prose(1200 + i)}")]
        want |= {(i + 2, i + 1)} if i % 2 else {(i + 1, i), (i + 2, i)}
    found = repeated_passages(frame(rows)).collect()
    assert {(r["doc_id"], r["component_id"]) for r in found} == want


def test_passages_equal_brute_force(frame, prose):
    """Texts put together from a few fragments: every two that share 50 words in a row must be in one component."""
    draw = random.Random(11)
    fragments = [prose(2000 + i, 30) for i in range(12)]
    rows = [(i, " ".join(draw.choice(fragments) if draw.random() < 0.6 else prose(3000 + 10 * i + k, 30) for k in range(6))) for i in range(150)]
    sets = {i: {tuple(w[k:k + 50]) for w in [t.split()] for k in range(len(w) - 49)} for i, t in rows}
    low = {i: i for i, _ in rows}
    for _ in range(len(rows)):
        before = dict(low)
        for a in sets:
            for b in sets:
                if sets[a] & sets[b]:
                    low[a] = low[b] = min(low[a], low[b])
        if low == before:
            break
    found = repeated_passages(frame(rows)).collect()
    got = {i: i for i, _ in rows} | {r[c]: r["component_id"] for r in found for c in ("doc_id", "copy_of")}
    together = [(a, b) for a in low for b in low if a < b and low[a] == low[b]]
    assert together and sum(got[a] == got[b] for a, b in together) >= 0.99 * len(together)
    texts = dict(rows)
    assert all(any(f in texts[r["doc_id"]] and f in texts[r["copy_of"]] for f in fragments) for r in found)


def test_passage_keys_of_many_texts_take_little_memory():
    random.seed(8)
    texts = [" ".join(str(random.randrange(10**6)) for _ in range(400)) for _ in range(2500)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(2500), pa.int64()), pa.array(texts)], ["doc_id", "text"])
    tracemalloc.start()
    found = sum(keys.num_rows for keys in _entries(80)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found > 0 and peak < 80 << 20
