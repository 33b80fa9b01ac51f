"""The search tables for benchmark passages.  All texts are made up."""

from __future__ import annotations

import random

from canopy.llm.decontaminate import PatternTables, words_of


def test_every_occurrence_is_found():
    rnd = random.Random(1)
    for _ in range(1500):
        variety, window = rnd.choice([1, 2, 4, 30]), rnd.choice([1, 2, 3, 5, 10])
        say = lambda n: " ".join(f"w{rnd.randrange(variety)}" for _ in range(n)).encode()
        items = [(str(i), say(rnd.randrange(16))) for i in range(rnd.randrange(6))]
        words = words_of(say(rnd.randrange(40)) + b" " + (rnd.choice(items)[1] if items else b"") + b" " + say(5))
        spans, found = set(), set()
        for item, text in items:
            pattern = words_of(text)
            length = min(window, len(pattern))
            for a in range(len(pattern) - length + 1 if pattern else 0):
                for b in range(len(words) - length + 1):
                    if words[b:b + length] == pattern[a:a + length]:
                        spans.add((b, b + length))
                        found.add(item)
        got, items_found = PatternTables(items, window).search(words)
        assert set(got) == spans and items_found == found


def test_tables_stay_in_proportion_to_the_items():
    rnd = random.Random(2)
    items = [(str(i), " ".join(f"word{rnd.randrange(5000)}" for _ in range(300)).encode()) for i in range(200)]
    assert PatternTables(items, 10).nbytes() < 8 * sum(len(text) for _, text in items)
