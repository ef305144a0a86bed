"""Archives, preference pairs and embedding links. All rows are made up."""

import base64
import hashlib
import io
import zipfile

import numpy as np

from tradelens.llm import vector_links
from tradelens.llm.preferences import preference_examples, turns_of
from tradelens.llm.warc_packages import WARC_MEMBER, members, read_packages, records, write_packages


def test_pages_round_trip(spark):
    rows = [(5, "http://a/é b", "<p>x</p>"), (3, None, "<p>x</p>"), (9, "http://c", None), (7, "u\r\nX: y", ""), (8, "http://d", "日本\r\n\r\n" * 5000), (None, "http://e", "<p>x</p>")]
    pages = spark.createDataFrame([(*r, "z", 1) for r in rows], "page_id long, url string, html string, sha1 string, first int")
    files = write_packages(pages)
    got = {r["page_id"]: r for r in read_packages(files).collect()}
    for page, _, html in rows:
        payload = (html or "").encode()
        assert (got[page]["payload_bytes"], got[page]["payload_digest"]) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
    assert {k: (r["record_type"], r["refers_to"]) for k, r in got.items()} == {
        3: ("response", None), 5: ("revisit", 3), 7: ("response", None), 9: ("revisit", 7), 8: ("response", None), None: ("response", None)}
    assert bytes(got[8]["payload"]).decode() == rows[4][2]
    assert {r["record_type"] for r in read_packages(write_packages(pages, min_revisit_bytes=100)).collect()} == {"response"}
    assert read_packages(write_packages(pages.limit(0))).count() == 0
    for row in files.collect():  # any ZIP tool can open a package, and a file is read by ranges alone
        with zipfile.ZipFile(io.BytesIO(row["content"])) as file:
            assert file.testzip() is None and members(lambda at, n, c=row["content"]: bytes(c[at:at + n]), len(row["content"]))[WARC_MEMBER].size == file.getinfo(WARC_MEMBER).file_size
        read = []
        list(records(lambda at, n, c=row["content"]: read.append(n) or bytes(c[at:at + n]), len(row["content"])))
        assert len(read) > 3


def test_prompt_is_the_longest_common_prefix(spark):
    a, b, c, d = ("user", "Hi"), ("assistant", "Yes"), ("assistant", "No"), ("user", "Why?")
    pairs = [(1, [a, b], [a, c]), (2, [a, b], [a, b, d, c]), (3, None, [a]), (4, [a], [a]), (5, [(None, None)], [("", "")])]
    frame = spark.createDataFrame([(*p, "s") for p in pairs], "pair_id long, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>, side string")
    got = {(r["pair_id"], r["side"]): r for r in preference_examples(frame).collect()}
    show = lambda turns: "".join(f"<|{r}|>\n{t}<|end|>\n" for r, t in turns)
    want = {1: ([a], [b], [c]), 2: ([a, b], [], [d, c]), 3: ([], [], [a]), 4: ([a], [], []), 5: ([("", "")], [], [])}
    for pair, (prompt, chosen, rejected) in want.items():
        for side, rest in (("chosen", chosen), ("rejected", rejected)):
            row = got[pair, side]
            assert (row["prompt_turns"], row["prompt"], row["completion"]) == (len(prompt), show(prompt), show(rest))
            assert [row["completion"][m["start"]:m["end"]] for m in row["mask"]] == [f"{t}<|end|>\n" for r, t in rest if r == "assistant"]


def test_turns_are_ordered_and_copies_count_once(spark):
    rows = [(1, 2, "user", "c"), (1, 1, "user", "b"), (1, 1, "user", "b"), (1, None, None, None), (2, 1, "user", "x")]
    got = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in turns_of(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got == {1: [("", ""), ("user", "b"), ("user", "c")], 2: [("user", "x")]}


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK", 16)  # so that a small group is dealt into blocks
    random = np.random.default_rng(3)
    centres = random.standard_normal((6, 8))
    vectors = [centres[0 if i < 60 else i % 6] * (1 + i) + random.standard_normal(8) * 0.06 * (1 + i) for i in range(110)]
    rows = [(i, v.tolist(), 1 if i < 60 else i % 2) for i, v in enumerate(vectors)]
    odd = [(200, None, 1), (201, [0.0] * 8, 1), (202, [1.0, None] * 4, 1), (203, [float("nan")] * 8, 1), (204, vectors[0].tolist(), None), (205, [], 1), (206, vectors[0].tolist()[:7], 1), (207, vectors[0].tolist(), 1)]
    valid = rows + odd[-1:]
    unit = np.array([v for _, v, _ in valid])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([x for _, _, x in valid])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label[None])
    np.fill_diagonal(linked, False)
    low = np.array([i for i, _, _ in valid])
    for _ in valid:
        low = np.minimum(low, np.where(linked, low[None], 999).min(axis=1))
    want = {i: (int(n), int(c)) for (i, _, _), n, c in zip(valid, linked.sum(axis=1), low)} | {i: (0, i) for i, _, _ in odd[:-1]}
    frame = spark.createDataFrame([(*r, 1, 2) for r in rows + odd], "vec_id long, embedding array<double>, label int, links int, key int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_links.linked_vectors(frame).collect()}
    assert sum(got[i] != want[i] for i in want) <= 2 and got.keys() == want.keys()  # hashing may miss a pair at the very threshold
    assert vector_links.linked_vectors(frame.limit(0)).count() == 0
