"""Quality rules, secret and licence scans. All texts, keys and passwords are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tradelens.llm.licences import file_licences
from tradelens.llm.perplexity import keep_good_documents, quality_verdicts
from tradelens.llm.secret_scan import candidates, find_secrets, mask_secrets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_verdicts(frame):
    stems = ["harbour", "evening", "lantern", "orchard", "thunder", "whisper", "meadow", "copper", "silver", "garden"]

    def plain(i):
        draw = random.Random(i)
        return " ".join(draw.choice(stems) + draw.choice(stems)[:3] for _ in range(120))

    rows = [(i, plain(i)) for i in range(60)]
    odd = [(100, None), (101, ""), (102, "a # b\na # b\n\n\n a # b"), (103, "é日本 x " * 60), (104, "same line here\n" * 40),
           (105, " ".join(f"{(k * 2654435761) % 2**32:08x}{(k * 40503) % 65536:04X}#%" for k in range(1, 200))), (106, plain(3) * 30)]
    got = {r["doc_id"]: r for r in quality_verdicts(frame(rows + odd)).collect()}
    for i, text in rows + odd:
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == counted(text)
        assert r["base_failed"] == (r["n_words"] < 50 or 2 * r["n_repeat_words"] > r["n_words"])
    assert all(got[i]["kept"] for i, _ in rows)
    assert not got[105]["base_failed"] and not got[105]["kept"]  # unlike the language of the others
    kept = keep_good_documents(frame([*rows, *odd, (None, "short")]))
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in got.items() if r["kept"]} | {None}
    assert quality_verdicts(frame([])).count() == 0


def log_perplexities(texts):
    """Modified Kneser-Ney over the bytes of words, by plain counting."""
    grams = lambda word: [padded[i:i + 5] for padded in [b"\2\2\2\2" + word.encode() + b"\3"] for i in range(len(padded) - 4)]
    counts = [Counter(g for text in texts for word in WORD.findall(text) for g in grams(word))]
    while len(counts) < 5:
        counts.insert(0, Counter(g[1:] for g in counts[0]))
    below = {b"": 1 / 256}
    for own in counts:
        times = Counter(own.values())
        share = times[1] / max(times[1] + 2 * times[2], 1)
        taken = [max(0.1 * k, min(k, k - (k + 1) * share * times[k + 1] / times[k])) if times[k] and times[1] + times[2] else k / 2 for k in (1, 2, 3)]
        total, left = Counter(), Counter()
        for g, n in own.items():
            total[g[:-1]] += n
            left[g[:-1]] += taken[min(n, 3) - 1]
        below = {g: (n - taken[min(n, 3) - 1] + left[g[:-1]] * below[g[1:]]) / total[g[:-1]] for g, n in own.items()}
    scores = [[math.log(below[g]) for word in WORD.findall(text) for g in grams(word)] for text in texts]
    return [-sum(s) / len(s) for s in scores]


@pytest.mark.parametrize("sent", [0, 3000, 10**6])
def test_every_gram_counts_with_its_own_probability(frame, monkeypatch, sent):
    monkeypatch.setattr("tradelens.llm.perplexity.SENT_GRAMS", sent, raising=False)
    draw = random.Random(5)
    texts = [" ".join("".join(draw.choice("aaaabbbccdefghijk") for _ in range(draw.randint(2, 9))) for _ in range(80)) for _ in range(150)]
    docs = frame(list(enumerate(texts)))
    both = docs.unionByName(docs.withColumn("lang", F.lit(None).cast("string")))  # another language with the same words
    want = [p for p in log_perplexities(texts) for _ in range(2)]
    got = sorted((r["doc_id"], r["log_perplexity"]) for r in quality_verdicts(both).collect())
    assert [p for _, p in got] == pytest.approx(want, abs=1e-6)


def test_secrets_are_found_and_masked(frame, prose):
    keys = [f"AKIA{'QWERTZUIOPASDFGH'[i:]}{'2345672345672345'[:i]}" for i in range(1, 9)]
    rows = [(i, f"{prose(i, 20)} {key} {prose(i, 9)}") for i, key in enumerate(keys)]
    rows += [(20 + i, f'{prose(i, 9)} password={i}f3a9c01b77e{i}d2a5 and 123456789012345{i} more') for i in range(8)] + [(40, None), (41, "")]
    found = {(r["doc_id"], r["start"], r["value"]) for r in find_secrets(frame(rows)).collect()}
    text = dict(rows)
    want = {(i, text[i].index(k), k) for i, k in enumerate(keys)}
    want |= {(20 + i, text[20 + i].index("=") + 1, f"{i}f3a9c01b77e{i}d2a5") for i in range(8)}
    assert found == want
    masked = {r["doc_id"]: r["text"] for r in mask_secrets(frame(rows)).collect()}
    assert masked[40] is None and masked[41] == "" and not any(v in (masked[i] or "") for i, _, v in want)
    assert "1234567890123451" in masked[21]
    assert find_secrets(frame([])).count() == 0


def test_assigned_values_of_any_form_are_found(frame, prose):
    values = ["hunter2", "P@ssw0rd!2024", "qWertZuiOpAs", "x7/k"]  # made up for the test
    rows = [(i, f"{prose(i, 9)} db_password_2={value}, {prose(i, 5)} 1234567890123{i}") for i, value in enumerate(values)]
    found = candidates(frame(rows)).collect()
    text = dict(rows)
    assert {(r["doc_id"], r["value"]) for r in found} >= set(enumerate(values))
    assert all(text[r["doc_id"]][r["start"]:].startswith(r["value"]) for r in found)
    assert {r["value"] for r in find_secrets(frame(rows)).collect()} == set(values[:3])


def test_secrets_are_masked_only_where_they_were_found(frame, prose):
    rows = [(i, f"{prose(i, 9)} password: JavaScript{i} must be on, é JavaScript{i}ing needs JavaScript{i} 123456789012345{i}") for i in range(6)]  # made up for the test
    rows += [(0, f"{prose(50, 3)} another text 0 under the same id"), (9, None)]
    masked = [(r["doc_id"], r["text"]) for r in mask_secrets(frame(rows)).collect()]
    want = [(i, text and text.replace(f"password: JavaScript{i}", "password: [secret removed]")) for i, text in rows]
    assert sorted(masked, key=str) == sorted(want, key=str)


def test_rare_secrets_are_found_among_many_copies(frame, prose, monkeypatch):
    monkeypatch.setattr("tradelens.llm.secret_scan.TRAINING_ROWS", 20)
    rows = [(i, f"{prose(1, 9)} 1234567890123456 {prose(1, 9)}") for i in range(300)]
    rows += [(1000 + i, f"{prose(i, 9)} {10**15 + i * 7919} {prose(i, 9)}") for i in range(300)]
    secrets = {2000 + i: f"{i}f3a9c01b77e{i}d2a5" for i in range(5)}  # made up for the test, and not named as secrets
    docs = frame(rows + [(i, f"{prose(i, 9)} {value} {prose(i, 9)}") for i, value in secrets.items()])
    reviewed = candidates(docs).withColumn("label", (F.col("doc_id") >= 2000).cast("double"))
    assert {r["doc_id"]: r["value"] for r in find_secrets(docs, reviewed).collect()} == secrets


def test_known_key_formats_stay_whatever_the_forest_says(frame, prose):
    rows = [(i, f"{prose(i, 9)} AKIAQWERTZUIOPASDF{i:02d} {prose(i, 9)} 123456789012345{i} password={i}f3a9c01b77e{i}d2a5") for i in range(8)]  # made up for the test
    docs = frame(rows)
    reviewed = candidates(docs).withColumn("label", F.col("value").rlike("f3a9").cast("double"))
    found = {r["value"] for r in find_secrets(docs, reviewed).collect()}
    assert found >= {f"AKIAQWERTZUIOPASDF{i:02d}" for i in range(8)}


def test_licences_are_stated_or_inherited(spark, prose):
    mit, gpl = "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3."
    rows = [(1, "a/LICENSE", mit), (2, "a/b/c/x.py", prose(1)), (3, "a/b/LICENSE.txt", gpl), (4, "a/y.py", prose(2)), (5, "a/b/z.py", f"{prose(3)}\nLicensed under CC BY-NC 4.0.\n{prose(4)}"),
            (6, "d/x.py", prose(5)), (7, None, None), (8, "ab/x.py", ""), (9, "top.py", "the license of the work"), (10, "a/w.py", None)]
    docs = spark.createDataFrame([(*r, "w", 1) for r in rows], "doc_id long, path string, text string, word string, unit int")
    got = {r["doc_id"]: (r["licence"], r["inherited_from"]) for r in file_licences(docs).collect()}
    assert got == {1: ("MIT", None), 2: ("GPL-3.0", "a/b"), 3: ("GPL-3.0", None), 4: ("MIT", "a"), 5: ("CC-BY-NC-4.0", None),
                   6: (None, None), 7: (None, None), 8: (None, None), 9: (None, None), 10: ("MIT", "a")}
