"""Near-duplicates and repeated passages against plain-Python versions, on invented texts with odd rows."""

import random
import re

import pytest
import xxhash

from laneqc.llm import graph, repeats, simhash

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_words string"


def rows(seed: int) -> list[tuple]:
    """Made-up documents with shared passages, copies, nulls, white space and repeated rows and ids."""
    rng = random.Random(seed)
    words = [f"w{i}é" for i in range(400)] + ["The", "a"]
    passage = " ".join(rng.choices(words, k=12))
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(30)]
    texts += [f"{t}\n{passage}  end" for t in texts[:10]] + texts[:4] + [texts[5] + " more", texts[5].upper(), "a " * 40]
    out = [(i, t, "x") for i, t in enumerate(texts)]
    return [*out, (3, texts[3], "x"), (500, None, None), (501, "", "x"), (502, " \n\t", "x"), (None, texts[7], "x")]


def without_repeats(data: list[tuple], size: int) -> list[tuple]:
    key = lambda r: (r[0] is None, r[0] or 0)
    first: dict[tuple, tuple] = {}
    for row in sorted(data, key=key):
        words = WORDS.findall(row[1] or "")
        for at in range(len(words) - size + 1):
            here = (key(row), at)
            first[tuple(words[at : at + size])] = min(first.get(tuple(words[at : at + size]), here), here)
    out = []
    for row in data:
        words = WORDS.findall(row[1] or "")
        gone = {
            at + i for at in range(len(words) - size + 1) for i in range(size) if first[tuple(words[at : at + size])] < (key(row), at)
        }
        out.append((row[0], None if row[1] is None else [w for i, w in enumerate(words) if i not in gone], len(words), len(gone)))
    return out


@pytest.mark.parametrize(("seed", "size"), [(1, 6), (2, 5), (3, 1)])
def test_repeats_equal_a_plain_search(spark, seed, size):
    data = rows(seed)
    found = repeats.remove_repeats(spark.createDataFrame(data, SCHEMA), min_words=size, screen_bits=12)
    assert found.columns == ["doc_id", "text", "n_words", "n_removed"]
    got = [(r.doc_id, None if r.text is None else WORDS.findall(r.text), r.n_words, r.n_removed) for r in found.collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, without_repeats(data, size)))


def plain_fingerprint(text: str | None, size: int = 4) -> int:
    words = WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def test_near_duplicates_equal_all_pairs(spark):
    data = rows(4)
    prints = [plain_fingerprint(r[1]) for r in data]
    lead = [r[0] if r[0] is not None else simhash.NO_ID for r in data]
    for _ in data:
        lead = [min(y for q, y in zip(prints, lead, strict=True) if (p ^ q).bit_count() <= 4) for p in prints]
    found = simhash.near_duplicates(spark.createDataFrame(data, SCHEMA)).collect()
    got = sorted((r.doc, r.fingerprint % 2**64, r.lead.doc) for r in found)
    assert got == sorted((r[0] if r[0] is not None else simhash.NO_ID, p, x) for r, p, x in zip(data, prints, lead, strict=True))
    kept = simhash.drop_near_duplicates(spark.createDataFrame(data, SCHEMA)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(lead))


def test_split_shards_lose_no_component(spark):
    rng = random.Random(5)
    prints = {0}
    while len(prints) < 60:
        prints.add(rng.choice(sorted(prints)) ^ 1 << rng.randrange(63))
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    for size in (4, 1000):
        found = graph.components(simhash.links(frame, 4, shard_size=size)).collect()
        assert {r.node for r in found} == prints
        assert {r.root for r in found} == {0}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(40, 30), (30, 30)], "a long, b long")
    assert {(r.node, r.root) for r in graph.components(links).collect()} == {(i, 0) for i in range(21)} | {(30, 30), (40, 30)}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repeats.remove_repeats(empty).collect() == []
    assert simhash.drop_near_duplicates(empty).collect() == []
