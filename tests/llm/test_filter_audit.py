"""The filters' interactions against a plain run of every order, on invented texts with odd rows."""

import random
import re
from collections import Counter
from itertools import permutations

from laneqc.llm import filter_audit

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, lang string, text string, part string"


def made_up() -> list[tuple]:
    rng, texts = random.Random(1), []
    for _ in range(150):
        words = [rng.choice(["é", "abc", "XY", "a#", "q"]) + str(rng.randrange(rng.choice([20, 400]))) for _ in range(rng.randint(150, 260))]
        texts.append(" ".join(w for w in words if rng.random() < 0.99 or "#" not in w).replace("#", rng.choice(["", "", "|"])))
    texts += [rng.choice(texts) for _ in range(60)] + [None, "", " \n", "A" * 50, "word " * 30000]
    rows = [(i, rng.choice(["en", "de", None]), t, "x") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows


def plain(rows: list[tuple], labels: dict[int, tuple]) -> Counter:
    first, failed = {}, {}
    for doc, lang, text, _ in sorted(rows):
        text = text or ""
        words = WORDS.findall(text)
        failed[doc] = lang or "", {
            name for name, fails in zip("ABCDE", [
                len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                re.search("[#$%&*|]", text), text in first], strict=True) if fails}
        first.setdefault(text, doc)
    out, total = Counter(), Counter()
    for part in {lang for lang, _ in failed.values()}:
        for order in permutations("ABCDE"):
            left = {d: f for d, (lang, f) in failed.items() if lang == part}
            every = dict(left)
            for step, name in enumerate(order, 1):
                gone = [d for d, f in left.items() if name in f]
                left = {d: f for d, f in left.items() if name not in f}
                fails = [f for f in every.values() if name in f]
                total[part, name] += len(gone)
                out[part, "".join(order), step, len(left), len(gone), len(fails) - len(gone), sum(len(f) == 1 for f in fails),
                    sum(labels.get(d, (0, 0))[0] == 1 for d in gone), sum(labels.get(d, (0, 0))[1] == 1 for d in gone)] += 1
    return Counter({(*row, total[row[0], row[1][row[2] - 1]]): n for row, n in out.items()})


def test_every_order_equals_a_plain_run(spark):
    rows, rng = made_up(), random.Random(2)
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 400, 2)}
    table = [(i, *x) for i, x in labels.items()] + [(None, 1, 1), (2, *labels[2])]
    found = filter_audit.filter_interactions(
        spark.createDataFrame(rows, SCHEMA).repartition(5), spark.createDataFrame(table, "doc_id long, quality int, toxic int"))
    assert Counter(tuple(r) for r in found.collect()) == plain(rows, labels)


def test_rows_of_one_id_are_one_document(spark):
    rows = [(1, "en", "a", None), (1, "en", "a", None), (None, "en", "a", None), (None, None, "b", None)]
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = filter_audit.filter_interactions(spark.createDataFrame(rows, SCHEMA), labels).where("filter_order = 'EABCD' and step = 1")
    assert sorted((r.part, r.kept, r.removed) for r in found.collect()) == [("", 1, 0), ("en", 2, 0)]


def test_empty_tables(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_interactions(spark.createDataFrame([], SCHEMA), labels).collect() == []
