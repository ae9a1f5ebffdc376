"""The corpus pipeline and the jobs over a whole folder, on made-up documents with planted cases."""

import hashlib
import math
import random
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from laneqc.llm import lm, packing, repeats, simhash, toxicity
from laneqc.session import shared_dir
from tests.llm.test_duplicates import WORDS, plain_fingerprint, without_repeats

TOXIC = range(300, 400)
COPY, FIRST, SECOND, TESTED, NULL, EMPTY = 400, 1, 2, 3, 401, 402


def made_up_texts() -> tuple[dict[int, str | None], str]:
    """Texts by id, and the benchmark item that one of them holds."""
    rng = random.Random(11)
    words = [f"w{i}é" if i % 9 == 0 else f"w{i}" for i in range(3000)]
    some = lambda n: rng.choices(words, k=n)
    texts = {i: " ".join(some(rng.randint(60, 120))) for i in range(300)}
    for i in TOXIC:
        mixed = some(60) + rng.choices(["grubbok", "zorgh", "you vile snarf"], k=20)  # invented insults
        rng.shuffle(mixed)
        texts[i] = " ".join(mixed)
    texts[COPY] = texts[0].upper().replace(" ", "\n").replace("É", "é")
    passage, item = " ".join(some(60)), " ".join(some(40))
    texts[FIRST] += f" {passage}"
    texts[SECOND] = f"{passage}\n{texts[SECOND]}"
    texts[TESTED] += f" {item} end"
    return texts | {NULL: None, EMPTY: ""}, item


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """The folder of the tables, and the texts by id."""
    texts, item = made_up_texts()
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, "en", "made up", len(text or ""), 0.5) for i, text in texts.items()]
    # The column of the name 'score' must not clash with what the stages add.
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double")
    documents.repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i in TOXIC)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def by_id(df) -> dict:
    rows = df.collect()
    out = {r.doc_id: r for r in rows}
    assert len(out) == len(rows)
    return out


def test_each_stage_takes_out_what_it_should(spark, corpus):
    folder, texts = corpus
    packed = corpus_pipeline.run(spark, folder).collect()
    [place] = {path.rsplit("/", 2)[0] for path in spark.read.parquet(f"{shared_dir(spark)}/laneqc/corpus_pipeline/*/packing").inputFiles()}
    stages = {name: by_id(spark.read.parquet(f"{place}/{name}")) for name, _ in corpus_pipeline.STAGES[:-1]}
    clean = set(texts) - set(TOXIC) - {NULL, EMPTY}  # one document without words may stay
    left = lambda name: set(stages[name]) - {NULL, EMPTY}
    assert left("toxicity") == clean
    assert left("near_duplicates") == left("repeated_passages") == clean - {COPY}
    assert left("benchmark_passages") == clean - {COPY, TESTED} == {r.doc_id for r in packed} - {NULL, EMPTY}
    before, after = stages["near_duplicates"], stages["repeated_passages"]
    assert {i for i in after if after[i].text != before[i].text} == {SECOND}
    assert WORDS.findall(after[SECOND].text) == WORDS.findall(texts[SECOND])[60:]
    assert after[SECOND].n_chars == len(after[SECOND].text) and after[SECOND].score == 0.5


def test_toxicity_of_documents_not_learned_from(spark, corpus):
    folder, texts = corpus
    rows = by_id(toxicity.document_toxicity(spark, folder))
    assert set(rows) == set(texts)
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and r.predicted == (r.score >= 0.3) and 0 <= r.score <= 1 for i, r in rows.items())
    judged = [(i in TOXIC, bool(r.predicted)) for i, r in rows.items() if r.held_out and texts[i]]
    assert len(judged) > 50 and all(is_toxic == found for is_toxic, found in judged)


def test_base_probabilities_equal_plain_counts(spark, corpus):
    folder, texts = corpus
    tokens = {i: [*WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or "")), None] for i, text in texts.items()}
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(t for i, row in tokens.items() if i not in held for t in row)
    total = counts.total()
    rows = by_id(lm.document_probabilities(spark, folder))
    assert set(rows) == set(texts)
    for i, r in rows.items():
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens[i])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i in held, len(tokens[i]), sum(t in counts for t in tokens[i]), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_digests_of_what_remains(spark, corpus):
    folder, texts = corpus
    rows = by_id(repeats.documents_without_repeats(spark, folder))
    expected = {
        i: (n, gone, hashlib.sha256(" ".join(kept or []).encode()).hexdigest()) for i, kept, n, gone in without_repeats(list(texts.items()), 20)}
    assert {i: (r.n_words, r.n_removed, r.kept_sha256) for i, r in rows.items()} == expected


def test_groups_of_near_duplicates(spark, corpus):
    folder, texts = corpus
    prints = {i: plain_fingerprint(text) for i, text in texts.items()}
    group = {i: i for i in texts}
    links = [(a, b) for a in texts for b in texts if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    for _ in texts:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    rows = by_id(simhash.document_near_duplicates(spark, folder))
    assert {i: (r.fingerprint, r.component_id) for i, r in rows.items()} == {i: (f"{prints[i]:016x}", group[i]) for i in texts}
    assert group[COPY] == 0 and group[EMPTY] == NULL


def best_fit(lengths: list[int], size: int = 2048) -> int:
    """How many sequences it takes to put each piece, the longest first, where it leaves least room."""
    room: list[int] = []
    for n in sorted(lengths, reverse=True):
        fitting = [i for i, left in enumerate(room) if left >= n]
        if fitting:
            room[min(fitting, key=room.__getitem__)] -= n
        else:
            room.append(size - n)
    return len(room)


def test_pieces_lie_side_by_side_in_their_sequences(spark, corpus):
    folder, texts = corpus
    rows = packing.packed_documents(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(texts)
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= best_fit([r.length for r in rows])
