"""Operators on single texts against brute force, libraries and round trips."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from velotrip.llm import word_ids
from velotrip.llm.character_map import CharacterMap
from velotrip.llm.decontamination import benchmark_overlap
from velotrip.llm.elias_fano import EliasFano
from velotrip.llm.license_scan import scan_licenses
from velotrip.llm.page_text import extract_pages, main_text
from velotrip.llm.piece_encoding import encode_pieces, piece_digests
from velotrip.llm.quality import FEATURES, fit_labelled, fit_preferences, middle_score, score_quality
from velotrip.llm.token_files import ByteEncoder, read_token_files, write_token_files

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("max_rows", [100_000, 0])
def test_benchmark_overlap(spark, docs, no_docs, texts, max_rows):
    """Also with tables too large to broadcast."""
    long, short = words(texts[4])[70:95], words(texts[9])
    items = [(5, " ".join(long)), (40, "TWO words"), (6, "not there at all"), (7, None), (8, ""), (9, " ".join(long[:12]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in benchmark_overlap(docs, benchmark, max_rows=max_rows).collect()}
    assert short == ["two", "words"] and set(got) == set(texts)
    for doc_id, text in texts.items():
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            for k in range(max(1, len(item) - 9)) if item else ():
                window = item[k : k + 10]
                for i in range(len(own) - len(window) + 1):
                    if own[i : i + len(window)] == window:
                        hit.update(range(i, i + len(window)))
                        found.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        r = got[doc_id]
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (len(own), len(hit), len(found), digest)
        assert r.contaminated == bool(hit)
    assert benchmark_overlap(no_docs, benchmark).count() == 0
    assert not benchmark_overlap(docs, benchmark.where("false")).where("contaminated").count()


def test_licenses(spark):
    rows = [
        (1, "Released under the MIT License. mit-license!"),
        (2, "Licensed under CC BY-NC 4.0. The GNU General Public License, or the Apache License"),
        (3, "no licence"),
        (4, None),
        (5, "mit the license general public"),
    ]
    got = {r.doc_id: tuple(r)[1:] for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == (7, 2, 3, 5, "mit", "mit", 1.0)
    assert got[2][:5] == (16, 2, 9, 14, "apache,gpl")
    assert got[2][5] == "apache,cc-by-nc,gpl"
    assert got[3] == (2, 0, None, None, "", "", 0.0) and got[4] == (0, 0, None, None, "", "", 0.0)
    assert got[5][1] == 0


def test_license_names_by_hand(spark, docs, texts):
    """Names counted word by word, in texts made up of their words."""
    names = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    draw = random.Random(12)
    vocabulary = ["MIT", "license", "License", "apache", "general", "public", "x", "é"]
    made = {i: " ".join(draw.choices(vocabulary, k=draw.randrange(60))) for i in range(80)}
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(made.items(), "doc_id long, text string")).collect()}
    for i, text in made.items():
        own = words(text)
        places = [(k, label) for name, label in names.items() for k in range(len(own)) if own[k : k + len(name.split())] == name.split()]
        starts = [k for k, _ in places]
        expected = (len(own), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))
        assert tuple(got[i])[1:6] == expected
    assert scan_licenses(docs.where("false")).count() == 0


def test_license_notices_told_apart(spark):
    notice = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    )
    texts = {
        1: notice.format(2), 2: notice.format(3), 3: "licensed under cc by-nc 4.0", 4: "licensed under CC BY 4.0",
        5: "4 0 4 0 4 0 licensed cc", 6: "Licensed under the Apache License, Version 2.0 (the License)",
        7: "Licensed by cc: apache, version 2 of a general license, or public",
    }
    texts |= {100 + i: "version 4 0 of the license 2 0 3" for i in range(50)}  # these words are no rarity here
    got = {r.doc_id: r.labels for r in scan_licenses(spark.createDataFrame(texts.items(), "doc_id long, text string")).collect()}
    expected = {1: "gpl,gpl-2.0", 2: "gpl,gpl-3.0", 3: "cc-by-nc", 4: "cc-by", 6: "apache,apache-2.0"}
    assert got == {i: expected.get(i, "") for i in texts}


PAGE = """<html><head><title>T</title><script>if (a < b) "<p>";</script></head><body class="has-sidebar">
<nav><a href="/">Home</a></nav><div class="cookie notice">We use cookies, as all pages do, to store things.</div>{0}
<div id="comments"><p>A reader says that this was a very good text to read on a long evening.</p></div>
<footer>&copy; nobody</footer></body></html>"""
BODY = "<h1>The &amp; title</h1><p>First  <b>bold</b>\n text, which goes on for a while &lt;here&gt;.<br>Next<p>Short."


def test_page_text(spark):
    expected = "The & title First bold text, which goes on for a while <here>. Next Short."
    pages = {
        1: PAGE.format(f"<article>{BODY}</article>"),
        2: PAGE.format(f"<div class='post'>{BODY}</div>"),
        3: PAGE.format(f"<main>{BODY}")[:-120],
        4: None,
        5: "",
        6: "<nav>only a menu</nav>",
    }
    frame = spark.createDataFrame([(i, "u", h) for i, h in pages.items()], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_pages(frame).collect()}
    assert got == {1: expected, 2: expected, 3: expected, 4: "", 5: "", 6: ""}
    assert main_text("a plain text") == "a plain text"


@pytest.mark.parametrize(
    "wrapper",
    [
        '<div class="page has-sidebar">{}</div>',
        '<div class="search-page"><div id="social">{}</div></div>',
        '<form id="all" action="/">{}</form>',
        '<div class="header-fixed">{}</div>',
    ],
)
@pytest.mark.parametrize("body", ["<article>{}</article>", "<main>{}</main>", "<div>{}</div>"])
def test_page_text_in_named_wrapper(wrapper, body):
    expected = "The & title First bold text, which goes on for a while <here>. Next Short."
    assert main_text(PAGE.format(wrapper.format(body.format(BODY)))) == expected


@pytest.mark.parametrize("tag", ["article", "main"])
def test_page_text_around_links(tag):
    """Lines made of links belong to a marked article, wherever they stand."""
    long = "A paragraph that goes on for quite a while. " * 9
    links = "".join(f'<li><a href="/{i}">Source {i}</a></li>' for i in range(5))
    page = f'<{tag}><h1><a href="/">Title</a></h1><p>{long}</p><ul>{links}</ul><p>The end.</p><p><a href="/">More</a></p></{tag}>'
    expected = f"Title {long}Source 0 Source 1 Source 2 Source 3 Source 4 The end. More"
    assert main_text(PAGE.format(page)) == expected
    others = '<p><a href="/">Another page</a></p>'
    assert main_text(PAGE.format(f"<main><p>Above.</p><article>{page}</article>{others}</main>")) == f"Above. {expected}"


@pytest.mark.parametrize(
    ("block", "text"),
    [
        ('<p title="the hidden valley">A walk.</p>', "A walk."),
        ('<div class="comment-free">No comment.</div>', "No comment."),
        ('<ul class="menu-of-the-day"><li>Soup</li></ul>', "Soup"),
        ("<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math>.</p>", "So x=2."),
        ("<p hidden>Not shown.</p>", ""),
        ("<p class=x style='color: red; display:none'>Not shown.</p>", ""),
        ('<div class="comment-list">Readers say.</div>', ""),
        ('<div data-x="a>b" id=cookie-notice>Cookies.</div>', ""),
    ],
)
@pytest.mark.parametrize("page", ["<article><h1>Title</h1><p>{0}</p>{1}<p>{0}</p></article>", "<h1>Title</h1><p>{0}</p>{1}<p>{0}</p>"])
def test_page_text_reads_attributes(page, block, text):
    long = "A paragraph that goes on for a while."
    assert main_text(page.format(long, block)) == " ".join(filter(None, ["Title", long, text, long]))


def test_page_text_in_widgets():
    parts = [f"Part {i} of the text, which is as long as the others." for i in range(4)]
    page = "".join(f'<div class="elementor-widget-container"><p>{part}</p></div>' for part in parts)
    assert main_text(PAGE.format(page)) == " ".join(parts)


def test_page_text_without_long_comments():
    """Comments are left out although they are articles and most of the text."""
    comments = '<div class="comments">' + "<article><p>I have a lot to say about this.</p></article>" * 20 + "</div>"
    assert main_text(f"<h1>Title</h1><p>The text of the page.</p>{comments}") == "Title The text of the page."


def test_pieces(docs, texts, tokenizers):
    model = (tokenizers / "piece_bpe_32k.model").read_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    digests = {r.doc_id: r for r in piece_digests(docs, model).collect()}
    for r in encode_pieces(docs, model).collect():
        text = texts[r.doc_id] or ""
        ids = library.encode(text, add_eos=True)
        data = text.encode()
        assert r.ids == ids and r.decoded == library.decode(ids) == text
        assert b"".join(data[a:b] for a, b in zip(r.starts, r.ends)) == data
        assert digests[r.doc_id].n_tokens == len(ids)
        assert digests[r.doc_id].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()


def test_ids_of_texts_with_marks_are_the_libraries(spark, tokenizers, scratch):
    """Texts that hold the signs with which tokenizers mark spaces and ends."""
    texts = ["a▁▁ ▁b c", "▁▁ ▁", "x<|endoftext|>", "one <|endoftext|> two  <|endoftext|>\n", "</s> <s>", " \u2581\n\n  y "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = (tokenizers / "piece_bpe_32k.model").read_bytes()
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    for row in encode_pieces(docs, model).collect():
        assert row.ids == pieces.encode(texts[row.doc_id], add_eos=True)
        assert row.ends[-1] == len(texts[row.doc_id].encode())
    tokenizer = (tokenizers / "byte_bpe_50k.json").read_text()
    write_token_files(docs, tokenizer, f"file://{scratch}/marks")
    for row in read_token_files(spark, f"file://{scratch}/marks").collect():
        ids = [*Tokenizer.from_str(tokenizer).encode(texts[row.doc_id], add_special_tokens=False).ids, 0]
        assert (row.n_tokens, row.ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))


def test_last_stage_keeps_spans_and_decoded_text(spark, docs, texts):
    for r in corpus_pipeline.encode_documents(spark, docs, "").collect():
        text = texts[r.doc_id] or ""
        assert len(r.ids) == len(r.starts) == len(r.ends) and r.ends[-1] == len(text.encode())
        assert r.decoded == text


def test_character_map_agrees_with_library():
    library = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc", add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=True
    )
    own = CharacterMap.of_model(library.serialized_model_proto())
    for text in ("ﬁne  ①２ café ", "ｱｲｳ x", " plain text", "é"):
        normal = library.normalize(text)
        aligned = own.align(text.encode())
        assert len(aligned) == len(normal.encode()) + 1
        assert (np.diff(aligned) >= 0).all() and aligned[-1] == len(text.encode())


def test_elias_fano():
    draw = np.random.default_rng(0)
    for values in ([], [5], [7, 7, 7], np.sort(draw.integers(-50, 10**6, 3000)), np.arange(1000) + 2**40):
        values = np.array(values, np.int64)
        coded, _ = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
        assert (coded.values == values).all()
        assert [coded.select(i) for i in range(0, len(values), 13)] == values[::13].tolist()
    assert len(EliasFano.encode(np.arange(0, 10**6, 100)).to_bytes()) < 12_000


def test_token_files(spark, docs, no_docs, texts, tokenizers, scratch):
    tokenizer = (tokenizers / "byte_bpe_50k.json").read_text()
    write_token_files(docs, tokenizer, f"file://{scratch}/tokens")
    got = {r.doc_id: tuple(r)[1:] for r in read_token_files(spark, f"file://{scratch}/tokens").collect()}
    library, start = Tokenizer.from_str(tokenizer), 0
    for doc_id, text in sorted(texts.items()):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert got[doc_id] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    write_token_files(no_docs, tokenizer, f"file://{scratch}/none")
    assert read_token_files(spark, f"file://{scratch}/none").count() == 0


def test_words_that_open_lines_are_encoded_together(tokenizers, monkeypatch):
    tokenizer = (tokenizers / "byte_bpe_50k.json").read_text()
    library, encoder, calls = Tokenizer.from_str(tokenizer), ByteEncoder(tokenizer), []
    ids_of = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda text: calls.append(text) or ids_of(text))
    texts = ["\n".join(f"word{i}é, {i} lines" for i in range(2000)), "'s one\n'll <two\n\u00a0x", "a\n", "\n", "", "b \nc"]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(calls) < 20


def test_texts_with_blank_lines_are_encoded_together(tokenizers, monkeypatch):
    """Each text has words of its own between blank lines, tabs and double spaces."""
    tokenizer = (tokenizers / "byte_bpe_50k.json").read_text()
    library, ids_of, calls = Tokenizer.from_str(tokenizer), ByteEncoder._ids, []
    monkeypatch.setattr(ByteEncoder, "_ids", lambda self, text: calls.append(text) or ids_of(self, text))
    texts = [f"The  word{i}é\n\n\tand {i}.\r\n  End\n\n" for i in range(300)]
    for text, ids in zip(texts, ByteEncoder(tokenizer).encode(texts), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(calls) < 20


@pytest.mark.parametrize("max_words", [1_000_000, 40])
def test_ids_of_any_white_space_are_the_librarys(tokenizers, monkeypatch, max_words):
    """Random texts, also with a table that forgets most words at once."""
    monkeypatch.setattr(word_ids, "MAX_WORDS", max_words)
    tokenizer = (tokenizers / "byte_bpe_50k.json").read_text()
    library, encoder, draw = Tokenizer.from_str(tokenizer), ByteEncoder(tokenizer), random.Random(3)
    parts = [" ", " ", "  ", "\n", "\r\n", "\t", "\v", "\x1c", "\x85", "\u00a0", "\u3000", "\u2028", "it's", "'ll", "é", "x1", "…,", "<|endoftext|>", "日本", "😀"]
    for _ in range(20):
        texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(200)]
        for text, ids in zip(texts, encoder.encode(texts), strict=True):
            assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    assert [len(ids) for ids in encoder.encode(["", ""])] == [0, 0]


def test_quality_on_held_out_documents(spark, medium_tables):
    docs, labels = (spark.read.parquet(f"{medium_tables}/{name}.parquet") for name in ("documents", "labels"))
    scored = score_quality(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert len(scored) > 50
    assert np.mean([r.predicted == r.quality for r in scored]) > 0.97
    nothing = score_quality(docs.limit(5), labels.where("false")).collect()
    assert len(nothing) == 5 and len({r.score for r in nothing}) == 1
    assert score_quality(docs.where("false"), labels).count() == 0


def test_preferences_are_fitted_to_all_pairs():
    """The loss over all pairs, written out, has no slope at the fitted weights."""
    draw = np.random.default_rng(9)
    features, good = draw.random((1300, 4)), draw.random(1300) < 0.6
    features[good, 1] += 0.3
    weights = np.array(fit_preferences(features, good).weights)
    differences = (features[good][:, None] - features[~good][None]).reshape(-1, 4)
    slope = differences.T @ (1 / (1 + np.exp(differences @ weights))) - 1e-3 * len(differences) * weights
    assert np.abs(slope).max() < 1e-4 * len(differences) and weights[1] > abs(weights[[0, 2, 3]]).max()


def test_every_labelled_document_is_learnt_from(spark):
    """A table of 24,000 labelled documents gives the model of all of them, in one
    task or many.  The features are made up for the test."""
    draw = np.random.default_rng(4)
    features, good = draw.random((24_000, len(FEATURES))), draw.random(24_000) < 0.4
    features[good, 2] += 0.2
    rows = [*zip(features.tolist(), good.astype(int).tolist())]
    labelled = spark.createDataFrame(rows, "features array<double>, quality int").repartition(7)
    model, expected = fit_labelled(labelled), fit_preferences(features, good)
    assert np.allclose(model.weights, expected.weights, atol=1e-6) and abs(model.cut - expected.cut) < 1e-6
    # The cut leaves as many documents below as there are bad ones.
    assert (features @ np.array(model.weights) < model.cut).sum() == (~good).sum()


def test_middle_score(spark):
    values = [0.0, 1e9, 1.0, 1.0 + 1e-15, 2.0, 2.0, 2.0]
    scores = spark.createDataFrame([(v,) for v in values], "score double")
    ordered = sorted(values)
    assert [middle_score(scores, n) for n in range(1, 7)] == [(a + b) / 2 for a, b in zip(ordered, ordered[1:])]
