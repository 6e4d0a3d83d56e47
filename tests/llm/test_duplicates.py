"""Duplicate operators against brute force over small texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from velotrip.llm import suffix_dedup
from velotrip.llm.chunk_dedup import SPACING, remove_repeated_chunks
from velotrip.llm.embedding_links import SMALL_BUCKET, embedding_links, meetings, unit_vectors
from velotrip.llm.near_duplicates import near_duplicates
from velotrip.llm.suffix_order import suffix_ranks


def test_near_duplicates(docs, no_docs, texts):
    got = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    groups = {2: 1, 3: 1, 9: 8}
    assert got == {i: (groups.get(i, i), i not in groups) for i in texts}
    assert near_duplicates(no_docs).count() == 0


def test_near_duplicate_chain_in_one_bucket(spark):
    """Each text is near the next, but the ends are far apart."""
    words = [f"w{i}" for i in range(400)]
    rows = [(k, " ".join(words[12 * k : 12 * k + 200])) for k in range(8)]
    got = {r.component_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {0}


@pytest.mark.parametrize("letters", [1, 2, 200])
def test_suffix_ranks(letters):
    draw = np.random.default_rng(letters)
    for n in (1, 2, 3, 4, 5, 50, 400):
        text = draw.integers(1, letters + 1, n)
        data = bytes(text.tolist())
        order = np.argsort(suffix_ranks(text, n), kind="stable").tolist()
        assert order == sorted(range(n), key=lambda i: data[i:])


def without_repeats(texts, length=100):
    seen, found = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(data[i : i + length])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        found[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return found


@pytest.mark.parametrize("common, strings", [(100_000, 150_000), (1, 50)])
def test_repeated_strings(docs, no_docs, texts, monkeypatch, common, strings):
    """Also with pieces taken for common and strings sorted in small parts."""
    monkeypatch.setattr(suffix_dedup, "COMMON", common)
    monkeypatch.setattr(suffix_dedup, "SORTED_STRINGS", strings)
    got = suffix_dedup.remove_repeated_strings(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == without_repeats(texts)
    assert {r.doc_id: r.row.row for r in got} == {i: i for i in texts}
    assert suffix_dedup.remove_repeated_strings(no_docs).count() == 0


def test_repeated_rows_keep_their_strings(spark, texts, monkeypatch):
    """A row is no earlier copy of itself, whichever task it is met in."""
    rows = [(i, texts[i], None, i) for i in (1, 1, 3, 4, 4, 4, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string, row int")
    expected = without_repeats({i: texts[i] for i in (1, 3, 4, 5)})
    for common, parts in ((100_000, 1), (100_000, 7), (0, 7)):
        monkeypatch.setattr(suffix_dedup, "COMMON", common)
        got = suffix_dedup.remove_repeated_strings(docs.repartition(parts)).collect()
        assert sorted(r.doc_id for r in got) == [1, 1, 3, 4, 4, 4, 5]
        assert all((r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == expected[r.doc_id] for r in got)


def test_repeated_chunks(docs, no_docs, texts):
    got = {r.doc_id: r for r in remove_repeated_chunks(docs).collect()}
    assert got[3].text == "" and got[3].n_removed == len(texts[3])
    assert "changed" in got[2].text and got[2].n_removed > 0.7 * len(texts[2])
    assert got[5].n_removed > 150 and got[5].text.endswith(texts[5][-300:])
    for i in (1, 4, 6, 8, 9, 10, 13, 14):
        assert got[i].text == texts[i]
    assert got[7].text == ""
    assert remove_repeated_chunks(no_docs).count() == 0


def test_only_long_repeats_are_removed(spark):
    """Texts that share strings of 60 to 140 bytes, and are cut where 100 repeat."""
    draw = random.Random(21)

    def letters(n: int) -> str:
        return "".join(draw.choices("abcdefghijklmnopqrstuvwxyz ,.", k=n))

    shared = {n: letters(n) for n in range(60, 141)}
    rows = [(n, f"{letters(200)}<{text}>{letters(150)}") for n, text in shared.items()]
    rows += [(1000 + n, f"{letters(170)}({text}){letters(130)}") for n, text in shared.items()]
    got = {r.doc_id: r for r in remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for doc_id, text in rows:
        cut = doc_id >= 1100
        assert got[doc_id].n_removed == (doc_id - 1000 if cut else 0)
        assert got[doc_id].text == (text.replace(shared[doc_id - 1000], "") if cut else text)


def test_passages_of_51_words(spark):
    """Each stands in two texts; the second loses it but for its edges."""
    draw = random.Random(5)
    kinds = [("abcdefgh", 9), ("ab", 2), ("xyzuvw", 1)]
    passages = [
        " ".join(draw.choice(letters) * draw.randint(1, most) for _ in range(51)) for letters, most in kinds for _ in range(150)
    ]
    passages += [" ".join(["na"] * 51), " ".join(["o"] * 51), " ".join(["one", "line", "again"] * 17)]
    rows, around = [], {}
    for i, passage in enumerate(passages):
        for doc_id, mark in ((i, "<"), (1000 + i, ">")):
            digest = hashlib.sha512(str(doc_id).encode()).hexdigest()
            around[doc_id] = digest + mark, mark + digest[::-1]
            rows.append((doc_id, f" {passage} ".join(around[doc_id])))
    got = {r.doc_id: r for r in remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, passage in enumerate(passages):
        before, after = around[1000 + i]
        assert len(passage) - 2 * SPACING < got[1000 + i].n_removed <= len(passage) + 2
        assert got[1000 + i].text.startswith(before) and got[1000 + i].text.endswith(after)


def test_embedding_links(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 24))
    rows = [(i, (centres[i % 6] + 0.2 * draw.normal(size=24) * (i < 60)).tolist()) for i in range(66)]
    rows += [(70 + k, (draw.normal(size=24)).tolist()) for k in range(40)]
    values = dict(rows)
    odd = [(200, None), (201, []), (202, [0.0] * 24), (203, [float("nan")] * 24), (204, [None] * 24), (205, [1.0, 2.0])]
    copies = [(300 + i, values[i]) for i in range(3)]
    schema = "vec_id long, embedding array<double>"
    got = {r.vec_id: r for r in embedding_links(spark.createDataFrame(rows + odd + copies, schema)).collect()}
    ids = [i for i, _ in rows + copies]
    unit = np.array([v for _, v in rows + copies])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    close = unit @ unit.T >= 0.9
    reach = np.linalg.matrix_power(close.astype(float), 32) > 0
    for k, i in enumerate(ids):
        first = min(ids[j] for j in np.flatnonzero(reach[k]))
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (close[k].sum() - 1, first, first == i)
    for i, _ in odd:
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)
    assert embedding_links(spark.createDataFrame([], schema)).count() == 0


def test_unit_vectors(spark):
    """The length is worked out once for a vector, not for each of its numbers."""
    rows = [(1, [3.0, -4.0]), (1, [0.0, -2e300]), (None, [1.0, 1.0]), (2, [1.0, None]), (3, None), (4, [0.0, -0.0])]
    unit = unit_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert sorted((r.vec_id, [round(x, 12) for x in r.embedding]) for r in unit.collect()) == [(1, [0.0, -1.0]), (1, [0.6, -0.8])]
    plan = unit._jdf.queryExecution().optimizedPlan().toString()
    assert "array_repeat" in plan and "/ sqrt(aggregate(" not in plan and "/ array_max(" not in plan


def test_buckets_are_compared_in_one_pass(spark):
    """All pairs of a small bucket that are close, and a large one by its first vector."""
    small = [(1, 0, 0, 7), (2, 1, 0, 7), (3, -1, 0, 7), (4, 0, 0, 8), (2, 1, 1, 7), (2, 1, 1, 7)]
    large = [(i, -(i % 2), 1, 9) for i in range(SMALL_BUCKET + 1)]
    met = meetings(spark.createDataFrame(small + large, "vec_id long, signs long, table int, key long"), 5)
    assert met._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    got = sorted((r.table, r.key, r.other, r.vec_id, r.large, r.close) for r in met.collect())
    assert got == [(0, 7, 1, 2, False, True)] + [(1, 9, 0, i, True, i > 0 and i % 2 == 0) for i in range(SMALL_BUCKET + 1)]


def test_groups_joined_by_few_vectors(spark):
    """Two groups on an arc, of which only the nearest ends are close."""
    angles = np.radians(np.concatenate([np.linspace(0, 20, 150), np.linspace(45, 65, 150)]))
    flat = np.zeros((300, 16))
    flat[:, 0], flat[:, 1] = np.cos(angles), np.sin(angles)
    rows = [(i, v.tolist()) for i, v in enumerate(flat)]
    got = {r.vec_id: r for r in embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    n_links = (flat @ flat.T >= 0.9).sum(axis=1) - 1
    assert {i: (got[i].n_links, got[i].component_id) for i in got} == {i: (n_links[i], 0) for i in range(300)}
