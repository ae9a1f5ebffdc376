"""Benchmark passages against a comparison of all places, on invented texts that share phrases."""

import random
import re
import time

import numpy as np
import pyarrow as pa

from laneqc.llm import contamination

WORDS = re.compile(r"[^\x00-\x20!-/:-@\[-`{-~]+")


def plain(text: str, items: list[str], min_words: int = 8, similarity: float = 0.8) -> dict[int, int]:
    """For each item found in the text, the most words that are equal at any place of the item."""
    words, found = WORDS.findall(text.lower()), {}
    for number, item in enumerate(items):
        own = WORDS.findall(item.lower())
        for start in range(-len(own), len(words)):
            same = [words[start + i] == w for i, w in enumerate(own) if 0 <= start + i < len(words)]
            total = np.append(0, np.cumsum(np.array(same, float) - similarity))
            best = max(((total[j] - total[i], -i, -j) for i in range(len(total)) for j in range(i + min_words, len(total))), default=None)
            if best and best[0] >= -1e-9:
                found[number] = max(found.get(number, 0), sum(same[-best[1] : -best[2]]))
    return found


def overlaps(texts: list[str], items: list[str]) -> list[dict[int, int]]:
    built = contamination.Items.build(np.arange(len(items)), pa.array(items), 8)
    return [{o["item"]: o["matched"] for o in found} for found in contamination._overlaps(pa.array(texts), built, 8, 0.8)]


def test_items_that_share_a_phrase_equal_a_comparison_of_all_places():
    rng, words = random.Random(1), [f"w{i}" for i in range(60)]
    phrase = "Choose the best answer to the question below and explain it"
    items = [f"{phrase}: {' '.join(rng.choices(words, k=rng.randint(3, 12)))}" for _ in range(40)]
    texts = [f"{phrase}. " * 5 + "end", f"so {phrase[:40]} no {items[3]} {phrase} x {items[4][9:]}", " ".join(rng.choices(words, k=50)), ""]
    texts += [" ".join(w if rng.random() < 0.93 else "new" for w in f"{rng.choice(items)} {phrase} {rng.choice(items)}".split()) for _ in range(6)]
    assert overlaps(texts, items) == [plain(text, items) for text in texts]


def test_a_phrase_of_ten_thousand_items_repeated_in_a_text_takes_seconds():
    phrase = "choose the best answer to the question below and explain it"
    items = [f"{phrase} a{i} b{i} c{i}" for i in range(10_000)]
    start = time.process_time()
    found, = overlaps([f"{phrase} " * 2000 + items[77]], items)
    assert time.process_time() - start < 20
    assert found == {i: 14 if i == 77 else 11 for i in range(10_000)}
