"""Operators that look at one text at a time. All texts here are made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from lapwise.llm import byte_bpe, extract, fingerprint, language, licenses, packing, quality

LONG = "The storm kept the fleet in port for three days and the crews mended nets while the harbour stayed quiet. " * 3
ODD_TEXTS = [None, "", " \n\t ", "a", "Übung macht den Meister 🙂", "x" * 50_000, "<|endoftext|> 12,345!!", "same", "same"]


def documents(spark, texts, extra=True):
    """Rows with ids from 0 and, to clash with result columns, columns named score, kept and text_sha256."""
    rows = [(i, t, "score", "kept", "sha") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, score string, kept string, text_sha256 string")
    return df if extra else df.select("doc_id", "text")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_article_is_told_from_page_furniture(spark):
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar"><nav><a href="/">Home</a></nav>
      <div id="cookie-notice">{LONG}</div><main><article><header><h1>Storm &amp; calm</h1></header><p>{LONG}<p>Short&nbsp;end.<br>Next
      line<script>var t="</p>";</script></p><aside>{LONG}</aside><form>Mail <input></form><section class="comments"><p>{LONG}</p>
      </section></article></main><div class="sidebar">{LONG}</div><footer>{LONG}</footer></body></html>"""
    rows = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, "u", ""), (4, "u", "only words"), (4, "u", "only words"),
                                  (5, "u", "<div " * 20_000)], "page_id long, url string, html string")
    found = extract.extract_main_text(rows).collect()
    texts = {r["page_id"]: r["text"] for r in found}
    assert texts[1] == f"Storm & calm\n\n{LONG.strip()}\n\nShort end. Next line"
    assert texts[2] == texts[3] == "" and texts[4] == "only words" and len(found) == 6
    assert all(r["n_chars"] == len(r["text"]) for r in found)
    assert extract.extract_main_text(rows.limit(0)).count() == 0


def test_pages_without_named_parts_use_words_and_links():
    tree = extract.fit_block_tree()
    page = f"<div><a href=a>Home</a> | <a href=b>About</a></div><div><p>{LONG}</p><p>Fine.</p><p>{LONG}</p></div><div>Imprint 2020</div>"
    assert extract.main_text(page, tree) == f"{LONG.strip()}\n\nFine.\n\n{LONG.strip()}"


def test_names_of_wrappers_and_lone_links_lose_no_text():
    tree = extract.fit_block_tree()
    p = f"<p>{LONG}</p>"
    for page in (f'<div class="site has-sidebar">{p}</div>', f'<div id="content" class="no-sidebar">{p}</div>', f'<div class="page--with-menu">{p}</div>'):
        assert extract.main_text(page, tree) == LONG.strip()
    for name in ("entry-header", "post-header"):
        page = f'<div class="post"><div class="{name}"><h1>Storm</h1><span>By Ann, 3 May</span></div>{p}</div><div class="header"><h2>Site</h2></div>'
        assert extract.main_text(page, tree) == f"Storm\n\n{LONG.strip()}"
    page = f'<article>{p}<ul><li><a href="/a">First boat</a></li><li>Nets</li></ul><table><tr><td><a href="/b">Port</a></td><td>7</td></tr></table>{p}</article>'
    assert extract.main_text(page, tree).split("\n\n")[1:-1] == ["First boat", "Nets", "Port", "7"]
    assert extract.main_text("<p>The fleet is home.</p><p>All crews are well.</p>", tree) == "The fleet is home.\n\nAll crews are well."


def test_byte_bpe_equals_the_library_and_decodes_exactly(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    rng = random.Random(3)
    texts = [*ODD_TEXTS, "".join(chr(rng.randint(1, 0xD7FF)) for _ in range(3000)), "ab" * 5000]
    found = by_id(byte_bpe.encode_texts(documents(spark, texts), path))
    for i, text in enumerate(texts):
        expected = np.array(library.encode_ordinary(text or ""), dtype="<u4").tobytes()
        assert bytes(found[i]["token_ids"]) == expected and found[i]["n_tokens"] == len(expected) // 4
        assert found[i]["ids_sha256"] == hashlib.sha256(expected).hexdigest()
        assert found[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert byte_bpe.encode_texts(documents(spark, []), path).count() == 0


def test_every_notice_gets_its_own_label_only(spark):
    own = [(label, f"Note. {text}. End.") for label, text in licenses.NOTICES]
    own += [("apache", "This work is licensed under the Apache License, Version 2.0."), ("mit", "This work is licensed under the MIT License."),
            ("", "This work is licensed under the Mozilla Public License."), ("", "the MIT the MIT the MIT the MIT"),
            ("gpl", "This work is licensed under the GNU General Public License, version 3"), ("", "this work is licensed under the terms of the owner")]
    found = by_id(licenses.scan_licenses(documents(spark, [t for _, t in own])))
    assert [found[i]["labels"] for i in range(len(own))] == [label for label, _ in own]


def test_phrases_equal_a_plain_scan(spark):
    rng = random.Random(8)
    words = ["cc", "by", "CC-BY", "general", "public", "license", "All", "rights", "reserved", "é", "x"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "-", ".\n"]) for _ in range(rng.randint(0, 60))) for _ in range(150)]
    found = by_id(licenses.scan_licenses(documents(spark, texts)))
    for i, text in enumerate(texts):
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        at = [(k, label) for label, phrase in licenses.PHRASES for k in range(len(own)) if own[k:k + len(phrase.split())] == phrase.split()]
        places = [k for k, _ in at]
        assert (found[i]["n_words"], found[i]["n_base"], found[i]["base_labels"]) == (len(own), len(at), ",".join(sorted({label for _, label in at})))
        assert (found[i]["first_word"], found[i]["last_word"]) == ((min(places), max(places)) if places else (None, None))


def test_license_phrases_and_notices(spark):
    texts = [None, "", "CC-BY 4.0 and cc by", "General public; LICENSE general public license. All rights reserved", "general license public",
             "Hereby permission is granted, free of charge, to any person obtaining one copy of this software",
             "permission to rest", "K cc" + " by" * 3, "all rights reserved " * 500]
    found = by_id(licenses.scan_licenses(documents(spark, texts)))
    rows = [(r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"]) for _, r in sorted(found.items())]
    assert rows[0] == rows[1] == (0, 0, None, None, "", "")
    assert rows[2] == (7, 2, 0, 5, "cc-by", "cc-by")
    assert rows[3] == (9, 3, 0, 6, "gpl,reserved", "gpl,reserved")
    assert rows[4][1] == 0 and rows[4][5] == ""
    assert rows[5][1] == 0 and rows[5][5] == "mit" and 0.6 <= found[5]["score"] < 1
    assert rows[6][5] == "" and rows[7][:4] == (5, 1, 1, 1)
    assert rows[8] == (1500, 500, 0, 1497, "reserved", "reserved")
    assert licenses.scan_licenses(documents(spark, [])).count() == 0
    repeated = documents(spark, texts).union(documents(spark, texts)).union(documents(spark, ["cc by"]))
    again = map(tuple, licenses.scan_licenses(repeated).collect())
    assert sorted(again, key=str) == sorted([*map(tuple, found.values()), (0, 2, 1, 0, 0, "cc-by", "cc-by", 1.0)], key=str)


def sentence(rng, words, n=40):
    return " ".join(rng.choice(words) for _ in range(n)) + "."


def test_language_on_held_out_texts(spark):
    rng = random.Random(5)
    words = {"en": "the of and with that this from water house night".split(), "de": "der die und nicht mit eine wasser haus nacht über".split(),
             "fr": "le la les des une dans avec eau maison nuit".split()}
    rows = [(i, sentence(rng, words[lang]), lang) for i, lang in enumerate(sorted(words) * 40)]
    labelled = spark.createDataFrame([*rows, (900, None, "en"), (901, "the", None)], "doc_id long, text string, lang string")
    model = language.fit_languages(labelled)
    texts = [sentence(rng, words["de"]), None, "12 34 !!", "", sentence(rng, words["fr"], 20_000)]
    found = by_id(language.identify_languages(documents(spark, texts), model))
    assert [found[i]["lang_pred"] for i in range(5)] == ["de", "und", "und", "und", "fr"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert language.fit_languages(labelled.limit(0)) is None
    assert by_id(language.identify_languages(documents(spark, ["word"]), None))[0]["lang_pred"] == "und"
    alone = language.fit_languages(labelled.filter("lang = 'en'"))
    assert by_id(language.identify_languages(documents(spark, ["word"]), alone))[0]["lang_pred"] == "en"


@pytest.mark.parametrize("n", [2, 4, 6, 9, 30])
def test_codewords_lie_apart(n):
    code = language.codewords(n)
    least = min(int((a != b).sum()) for i, a in enumerate(code) for b in code[:i])
    assert least >= max(1, code.shape[1] // 4)


def test_quality_on_held_out_texts(spark):
    rng = random.Random(7)
    words = [w.strip(".") for w in LONG.split()]
    good = [sentence(rng, words, rng.randint(5, 200)).capitalize() for _ in range(150)]
    poor = [" ".join([rng.choice(words)] * rng.randint(5, 200)) if i % 2 else sentence(rng, words).upper().replace(" ", "!! ") for i in range(150)]
    docs = documents(spark, good + poor)
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300) if i % 3] + [(0, None)], "doc_id long, quality int")
    found = by_id(quality.score_quality(docs, quality.fit_quality(docs, labels)))
    assert np.mean([found[i]["predicted"] == int(i < 150) for i in range(0, 300, 3)]) > 0.95
    odd = quality.score_quality(documents(spark, ODD_TEXTS), quality.fit_quality(docs, labels)).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r["score"] <= 1 for r in odd)
    assert quality.fit_quality(docs, labels.limit(0)) is None
    assert quality.score_quality(documents(spark, ["x"]), None).first()["predicted"] == 1


def test_fingerprints_stand_edits(spark):
    rng = random.Random(11)
    vocabulary = ["".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(2000)]
    texts = [sentence(rng, vocabulary, 200) for _ in range(60)]
    texts[7] = None
    texts[9] = texts[8]
    docs = documents(spark, texts)
    found = by_id(fingerprint.compare_edited(docs, fingerprint.band_lexicon(docs)))
    assert len(found) == 60
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % 60] or ""
        edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and found[i]["n_chars"] == len(text)
    assert found[8]["fingerprint"] == found[9]["fingerprint"] and found[8]["near_next"] == 1
    others = [r for i, r in found.items() if i not in (6, 7, 8, 9)]
    assert np.mean([r["near_edited"] for r in others]) > 0.35 > 0.1 > np.mean([r["near_next"] for r in others])
    single = fingerprint.compare_edited(documents(spark, ["one text"]), np.empty(0, dtype=np.uint64)).first()
    assert single["near_next"] == 1
    assert fingerprint.compare_edited(documents(spark, []), fingerprint.band_lexicon(documents(spark, []))).count() == 0


def test_followers_across_parts(spark, monkeypatch):
    monkeypatch.setattr(fingerprint, "ROWS_IN_ORDER", 7)
    ids = random.Random(2).sample(range(10_000), 100)
    docs = spark.createDataFrame([(i, f"text {i} " * 5) for i in ids], "doc_id long, text string").repartition(5)
    found = by_id(fingerprint.compare_edited(docs, np.empty(0, dtype=np.uint64)))
    order = sorted(ids)
    assert sorted(found) == order
    for here, after in zip(order, order[1:] + order[:1], strict=True):
        text = f"text {here} " * 5
        edited = text[:len(text) - len(text) // 4] + (f"text {after} " * 5)[:len(text) // 4]
        assert found[here]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()


def test_followers_of_text_ids_and_missing_ids(spark, monkeypatch):
    monkeypatch.setattr(fingerprint, "ROWS_IN_ORDER", 2)
    big = 2**60 + 1
    for ids, kind, order in ((["b", None, "a", "ba", "zoë"], "string", [None, "a", "b", "ba", "zoë"]),
                             ([3, None, -1, big, 1], "long", [-1, None, 1, 3, big]), ([None, None], "long", [None, None])):
        docs = spark.createDataFrame([(i, "same" if len(ids) == 2 else f"{i} text" * 4) for i in ids], f"doc_id {kind}, text string")
        found = {r["doc_id"]: r["edited_sha256"] for r in fingerprint.compare_edited(docs, np.empty(0, dtype=np.uint64)).collect()}
        text = {r["doc_id"]: r["text"] for r in docs.collect()}
        for here, after in zip(order, order[1:] + order[:1], strict=True):
            quarter = len(text[here]) // 4
            edited = text[here][:len(text[here]) - quarter] + text[after][:quarter]
            assert found[here] == hashlib.sha256(edited.encode()).hexdigest()


def packed_rows(df, key="doc_id"):
    pieces, sequences = {}, {}
    for r in df.collect():
        pieces.setdefault(r[key], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append(r)
    return pieces, sequences


def test_packing_keeps_every_id_and_fills_sequences(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True  # names of special tokens in a text are ordinary text
    rng = random.Random(13)
    texts = [*ODD_TEXTS[:-1], *(sentence(rng, "It's Über-warm, says AΣ. 42".split(), rng.randint(1, 4000)) for _ in range(60))]
    pieces, sequences = packed_rows(packing.pack_texts(documents(spark, texts).repartition(3), path))
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4").tobytes()
        own = sorted(pieces[i], key=lambda r: r["start"])
        assert b"".join(bytes(r["token_ids"]) for r in own) == ids
        assert all(r["doc_tokens"] == len(ids) // 4 and r["ids_crc32"] == zlib.crc32(bytes(r["token_ids"])) for r in own)
        assert own[0]["start"] == 0 and all(a["start"] + a["length"] == b["start"] for a, b in zip(own, own[1:], strict=False))
    for rows in sequences.values():
        rows.sort(key=lambda r: r["offset"])
        size = sum(r["length"] for r in rows)
        assert rows[0]["offset"] == 0 and all(a["offset"] + a["length"] == b["offset"] for a, b in zip(rows, rows[1:], strict=False))
        assert size <= 2048 and size & (size - 1) == 0
    assert packing.pack_texts(documents(spark, []), path).count() == 0


def test_packing_whole_examples_within_all_limits(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    rng = random.Random(17)
    rows = [(i, "ask " * rng.randint(0, 30), "say " * rng.randint(0, 30)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, prompt string, text string").coalesce(1)
    df = packing.pack_texts(docs, path, prompt_col="prompt", max_tokens=100, max_segments=4, max_loss_tokens=50, cut=False)
    pieces, sequences = packed_rows(df)
    assert all(len(p) == 1 for p in pieces.values()) and len(pieces) == 300
    says = {i: text.count("say") + 1 for i, _, text in rows}
    for s in sequences.values():
        assert len(s) <= 4 and sum(r["length"] for r in s) <= 100 and sum(says[r["doc_id"]] for r in s) <= 50
