"""Near-duplicates by MinHash against all pairs of invented texts, with odd rows."""

import random
import re

import pytest

from laneqc.llm import minhash

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n string"


def shingles(text: str | None, size: int) -> frozenset:
    words = WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def leads(data: list[tuple], size: int) -> list[int]:
    sets = [shingles(row[1], size) for row in data]
    lead = [minhash.NO_ID if row[0] is None else row[0] for row in data]
    links = [[j for j, b in enumerate(sets) if a and b and 100 * len(a & b) >= 80 * len(a | b)] for a in sets]
    for _ in data:
        lead = [min([own, *(lead[j] for j in near)]) for own, near in zip(lead, links, strict=True)]
    return lead


def made_up(seed: int) -> list[tuple]:
    """Texts that drift away from each other word by word, so that similarities lie on both sides of the limit."""
    rng, words = random.Random(seed), [f"w{i}é" for i in range(500)]
    texts = []
    for _ in range(12):
        text = rng.choices(words, k=rng.randint(1, 120))
        for _ in range(rng.randint(1, 15)):
            texts.append(" ".join(text))
            for _ in range(rng.randint(0, 1 + len(text) // 12)):
                text[rng.randrange(len(text))] = rng.choice(words)
    rng.shuffle(texts)
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    odd = [(900, None), (901, ""), (902, " \n"), (903, "One"), (904, "one"), (905, "One\tTwo"), (906, "word " * 30000), (None, texts[3])]
    return [*rows, *((i, t, "x") for i, t in odd), (2, texts[2], "x"), (2, texts[9], "x"), (907, texts[4].upper(), None)]


@pytest.mark.parametrize(("seed", "size", "options"), [(1, 2, {}), (2, 5, {"shard_size": 4}), (3, 1, {"shard_size": 2})])
def test_components_equal_all_pairs(spark, seed, size, options):
    data = made_up(seed)
    found = minhash.near_duplicates(spark.createDataFrame(data, SCHEMA), shingle_words=size, **options).collect()
    want = [(minhash.NO_ID if r[0] is None else r[0], len(shingles(r[1], size)), lead) for r, lead in zip(data, leads(data, size), strict=True)]
    assert sorted((r.doc, r.n, r.lead.doc) for r in found) == sorted(want)


def test_components_near_the_limit(spark):
    """Texts that all are about as similar as the limit, in shards smaller than their cluster."""
    base = [f"a{i}" for i in range(100)]
    texts = [" ".join(base[:i] + [f"b{i}{j}" for j in range(8)] + base[i + 8 :]) for i in range(0, 92, 4)]
    data = [(i, t, None) for i, t in enumerate(texts)]
    found = minhash.near_duplicates(spark.createDataFrame(data, SCHEMA), shingle_words=1, shard_size=3).collect()
    assert sorted((r.doc, r.lead.doc) for r in found) == [(row[0], lead) for row, lead in zip(data, leads(data, 1), strict=True)]


def test_buckets_shuffle_each_key_once(spark):
    data = [(i, " ".join(f"w{i // 2}x{j}" for j in range(20)) + f" {i}", None) for i in range(40)]
    nodes = minhash.sketched(spark.createDataFrame(data, SCHEMA), "doc_id", "text", 1)
    found = minhash.buckets(nodes)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    keys: dict[int, set] = {}
    for key, node in minhash.band_keys(nodes).collect():
        keys.setdefault(key, set()).add(node)
    want = sorted((key, min(own), node) for key, own in keys.items() if len(own) > 1 for node in own)
    assert want and sorted(tuple(r) for r in found.collect()) == want


def test_screen_drops_most_rows_that_are_not_wanted(spark):
    rows = spark.range(20000).selectExpr("id as doc", "id * 7 as tag", "'x' as text")
    wanted = rows.where("doc % 100 = 0").select("doc", "tag")
    found = {r.doc for r in minhash.screened(rows, wanted, "doc", "tag").collect()}
    assert found >= set(range(0, 20000, 100)) and len(found) < 300


def test_empty_table(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_documents_of_a_folder(spark, tmp_path):
    rows = [(3, "A b c d e f g h i j k l", 1), (5, "a b c d e f g h i j k x", 1), (4, None, 1), (6, None, 1)]
    spark.createDataFrame(rows, "doc_id long, text string, Kept int").write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(tuple(r) for r in minhash.document_near_duplicates(spark, str(tmp_path)).collect())
    assert found == [(3, 11, 3, True), (4, 0, 4, True), (5, 11, 3, False), (6, 0, 6, True)]
