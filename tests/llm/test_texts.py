"""Scoring, extraction, counting and packing on small invented texts, with odd rows."""

import itertools
import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from laneqc.llm import contamination, licences, lm, packing, quality, token_counts, toxicity, web

ODD = [None, "", " \n\t ", "x", "a  b   c  d's 12é\n\n  🙂🙂 日本語  ", "word " * 3000, " lead", "<|endoftext|> it", "so  <|endoftext|><|endoftext|>\n\n it <|endoftext|"]
SCHEMA = "doc_id long, text string, score string"
FOLDER = os.environ["TOKENIZER_DIR"]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], SCHEMA)


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences(spark):
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    texts = ODD + [" ".join(random.Random(i).choices(["the", "Öl,", "of\n", "x1"], k=i * 7)) for i in range(40)]
    pieces = packing.pack(frame(spark, texts), f"{FOLDER}/byte_bpe_50k.tiktoken").collect()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.piece)
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert sum(p.length for p in own) == len(ids)
        assert [p.ids_crc32 for p in own] == [zlib.crc32(ids[p.start : p.start + p.length].tobytes()) for p in own]
    ends: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 2048


def test_plan_is_close_to_the_least_number_of_sequences():
    counts = np.bincount(np.random.default_rng(1).lognormal(3, 1, 20000).astype(int).clip(1, 256), minlength=257)
    plan = packing.plan(counts)
    used = plan["sequence"].max() + 1
    assert used <= 1.01 * math.ceil((counts * np.arange(257)).sum() / 256) + 1


def test_token_counts_equal_a_unigram_tokenizer(spark):
    path = f"{FOLDER}/piece_bpe_32k.model"
    pieces = [("<unk>", 0.0), *token_counts.vocabulary(path), *((f"<0x{i:02X}>", 0.0) for i in range(256))]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, True))
    found = token_counts.count_tokens(frame(spark, ODD), path).collect()
    want = [len(tokenizer.encode("▁" + t.replace(" ", "▁")).ids) if t else 0 for t in ODD]
    assert [r.n_tokens for r in sorted(found, key=lambda r: r.doc_id)] == want


def test_toxicity_is_learned_and_leaves_clean_texts_alone(spark):
    rng, words = random.Random(2), [f"w{i}" for i in range(300)]
    # "grubble" is an invented insult.
    texts = [" ".join(rng.choices(words, k=40) + ["Grubble!"] * (i % 5 == 0)) for i in range(400)]
    docs = frame(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert all((scores[i] >= 0.3) == (i % 5 == 0) for i in range(400))
    kept = toxicity.drop_toxic(docs, model).collect()
    assert {r.doc_id for r in kept} == {i for i in range(402) if i >= 400 or i % 5}
    assert {r.score for r in kept} == {"kept"}


def test_benchmark_passages_are_found_despite_replaced_words(spark):
    rng = random.Random(3)
    item, other = ([f"{c}{rng.randrange(10**6)}" for _ in range(20)] for c in "ab")
    changed = item[:9] + ["new"] + item[10:]
    noise = " ".join(f"n{i}" for i in range(30))
    docs = frame(spark, [f"{noise} {' '.join(item).upper()}, {noise}", f"{noise}\n{' '.join(changed)}", noise, " ".join(item[:6]), None, ""])
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(other)), (9, None), (None, noise)], "item_id long, text string")
    for block in (2_000_000, 20):
        found = contamination.benchmark_overlaps(docs, benchmark, block_words=block).where("size(overlaps) > 0").collect()
        got = {(r.doc_id, o.item, o.start, o.n_words, o.matched) for r in found for o in r.overlaps}
        assert got == {(0, 7, 30, 20, 20), (1, 7, 30, 20, 19)}
    assert {r.doc_id for r in contamination.drop_contaminated(docs, benchmark).collect()} == {2, 3, 4, 5}


def test_short_benchmark_passages_are_found_wherever_their_words_are_replaced(spark):
    item = [f"w{i}" for i in range(15)]
    places = [gone for n in (2, 3) for gone in itertools.combinations(range(15), n)]
    docs = frame(spark, [" ".join(["before", *("new" if i in gone else w for i, w in enumerate(item)), "after"]) for gone in places])
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r.overlaps for r in contamination.benchmark_overlaps(docs, benchmark).collect()}
    assert [gone for i, gone in enumerate(places) if not found[i]] == []
    assert all(o.n_words >= 8 and o.matched >= 0.8 * o.n_words for overlaps in found.values() for o in overlaps)
    assert [tuple(o) for o in found[places.index((6, 8))]] == [(7, 1, 15, 13)]


def test_licence_notices(spark):
    texts = ["some text\nReleased under the MIT license\nmore", "Licensed under the Apache License, Version 2.0.\n" * 2, "MIT", None, ""]
    found = licences.licence_notices(frame(spark, texts)).collect()
    assert {(r.doc_id, r.licence, r.n_notices) for r in found} == {(0, "MIT", 1), (1, "Apache-2.0", 2)}


def test_licences_are_found_inside_sentences_and_across_lines(spark):
    whole = dict(licences.templates()[len(licences.NOTICES):])
    header = (
        "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
        "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version."
    )
    texts = {
        "This project is licensed under the MIT License.": "MIT", whole["MIT"].split("\n\n")[0].replace("\n", " "): "MIT", header: "GPL",
        "We met under the trees.\nThis was released under the MIT\nLicense. Then we left.": "MIT", "The trees are under the general licence of the town.": None,
        **{f"Some words before.\n{text}\nSome words after.": name for name, text in whole.items()},
    }
    found = licences.licence_notices(frame(spark, list(texts))).collect()
    names = [{r.licence for r in found if r.doc_id == i and r.similarity > 0.9} for i in range(len(texts))]
    assert names == [{name} - {None} for name in texts.values()]


def test_all_licence_texts_in_one_document(spark):
    whole = dict(licences.templates()[len(licences.NOTICES):])
    start = time.monotonic()
    found = licences.licence_notices(frame(spark, ["\n".join(whole.values()), "\n\n".join([whole["MIT"]] * 3)])).collect()
    assert time.monotonic() - start < 90  # comparing all places took longer for two of them
    assert {r.licence: r.n_notices for r in found if r.doc_id == 0 and r.licence in whole} == dict.fromkeys(whole, 1)
    assert [(r.licence, r.similarity, r.n_notices) for r in found if r.doc_id == 1] == [("MIT", 1.0, 3)]


def test_probabilities_of_all_tokens_add_up_to_one(spark):
    training = spark.createDataFrame([("a b a c",), ("b a d e f",), (None,)], "text string")
    # Texts of one word: with P(word) * P(end) for each, unknown words of every class included.
    found = {r.doc_id: r for r in lm.score(frame(spark, ["A b", "a zz", None]), training).collect()}
    count = Counter("a b a c b a d e f".split()) + Counter({"end": 3})
    total = sum(count.values()) + len(count) + 1
    assert found[0].base_score == pytest.approx(sum(math.log10((count[w] + 1) / total) for w in ("a", "b", "end")))
    assert [(found[i].n_tokens, found[i].n_known) for i in range(3)] == [(3, 3), (3, 2), (1, 1)]
    assert all(r.score < 0 and r.train_tokens == 12 for r in found.values())
    logs = lm.class_logs(np.random.default_rng(1).normal(size=(lm.PLACES + 1, lm.CLASSES)).astype(np.float32), np.array([[1, 2, 3]]))
    assert np.exp(logs).sum() == pytest.approx(1, abs=1e-5)


def test_endings_after_the_same_words_share_a_class():
    follows = np.zeros((lm.ENDINGS, lm.CONTEXTS), np.int64)
    kinds = np.arange(300) % 3  # each kind of ending follows words of its own
    for ending, kind in enumerate(kinds):
        follows[ending, kind * 10 : kind * 10 + 10] = 1000 - ending
    class_of = lm.group_endings(follows)
    assert all(len(set(kinds[class_of[:300] == c])) <= 1 for c in range(lm.CLASSES))
    assert class_of[lm.ENDINGS - 1] == lm.CLASSES - 1 and (class_of[:-1] < lm.CLASSES - 1).all()
    assert len(lm.group_endings(np.zeros_like(follows))) == lm.ENDINGS


def test_quality_rejects_other_writing(spark):
    rng = random.Random(4)
    clean = [" ".join("".join(rng.choices("etaoin", k=rng.randint(2, 8))) for _ in range(80)) for _ in range(60)]
    strange = " ".join("".join(rng.choices("QXZ%", k=8)) for _ in range(80))
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*clean, strange, "same word " * 60, "short", None])], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality.judge(docs).where("kept").collect()}
    assert len(kept) >= 57 and not kept & {60, 61, 62, 63}


def test_quality_counts_equal_a_plain_version(spark):
    # Made-up texts with repeated lines and words, symbols and other scripts.
    rng = random.Random(6)
    texts = ODD + ["".join(rng.choices(["a b c", "é", "#", "\n", " ", "word", "日本", "<|", "\t"], k=rng.randint(0, 300))) for _ in range(60)]

    def plain(text: str) -> tuple:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(runs)
        covered = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed

    found = {r.doc_id: r for r in quality.measure(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert tuple(found[i][c] for c in (*quality.COUNTS, "base_failed")) == plain(text or "")


def test_quality_keeps_columns_of_clashing_names(spark):
    names = ["doc_id", "text", "lang", "language", "part", "middle", "spread", "own_0", "Kept"]
    docs = spark.createDataFrame([(1, "word", None, "a", "b", "c", "d", "e", "f")], "doc_id long, " + ", ".join(f"{n} string" for n in names[1:]))
    judged = quality.judge(docs)
    assert judged.columns[:7] == ["doc_id", "lang", "language", "part", "middle", "spread", "own_0"]
    assert judged.first()[:7] == (1, None, "a", "b", "c", "d", "e")
    assert not judged.first()["kept"]


def test_kneser_ney_probabilities_add_up_to_one(spark):
    model = quality.fit(spark.createDataFrame([("the cat sat on the mat and then that hat " * 1 + " ".join(f"the{i}" for i in range(60)),)], "text string"))
    context = int.from_bytes(b" the", "big") << 8
    assert model.probability(context + np.arange(256)).sum() == pytest.approx(1, abs=1e-4)


def test_perplexity_counts_every_gram_however_few_are_sent_to_tasks(spark, monkeypatch):
    rng = random.Random(8)
    texts = [None, ""] + [" ".join("".join(rng.choices("etaoinß", k=rng.randint(1, 7))) for _ in range(70)) for _ in range(30)]
    whole = {r.doc_id: r.log_perplexity for r in quality.measure(frame(spark, texts)).collect()}
    for entries in (300, 0):
        monkeypatch.setattr(quality, "ENTRIES", entries)
        found = {r.doc_id: r.log_perplexity for r in quality.measure(frame(spark, texts)).collect()}
        assert found == {i: x and pytest.approx(x, rel=1e-9) for i, x in whole.items()}


def test_main_text_of_pages(spark):
    page = (
        "<html><head><title>T</title><script>if (a<b) x('</p>')</script></head><body><header><a href=/>Home</a></header>"
        "<nav><ul><li><a href=/a>A</a><li><a href=/b>B</a></ul></nav><article><header><h1>Head &amp; more</h1></header>"
        "<p>One<br>two &eacute;\n  <b>three</b><p>Four.<aside>See also</aside></article>"
        "<div class='comments'><p>I think that this is a very long comment by a reader</p></div><footer>&copy; me</footer>"
    )
    pages = spark.createDataFrame([(1, page, 5), (2, None, 5), (3, "", 5), (4, "<nav>x</nav>", 5)], "page_id long, html string, n_chars int")
    found = {r.page_id: (r.text, r.n_chars) for r in web.extract_text(pages).collect()}
    text = "Head & more\n\nOne two é three\n\nFour."
    assert found == {1: (text, len(text)), 2: ("", 0), 3: ("", 0), 4: ("", 0)}


def test_empty_tables(spark):
    empty, benchmark = frame(spark, []), spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score(empty, toxicity.train(empty, labels)).collect() == []
    assert contamination.drop_contaminated(empty, benchmark).collect() == []
    assert packing.pack(empty, f"{FOLDER}/byte_bpe_50k.tiktoken").collect() == []
    assert lm.score(empty, empty).collect() == []
    assert quality.judge(empty, lang_col="score").collect() == []
    assert licences.licence_notices(empty).collect() == []
