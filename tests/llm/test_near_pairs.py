"""How many pairs near de-duplication compares, on texts made up for the test."""

from __future__ import annotations

import random

from shelflake.llm import near_dedup


def test_texts_just_below_the_threshold_are_not_all_compared(spark, monkeypatch):
    draw = random.Random(2)
    base = [f"w{i}" for i in range(300)]

    def changed(n):
        words = list(base)
        for at in draw.sample(range(len(words)), n):
            words[at] = f"x{draw.random()}"
        return " ".join(words)

    near = [changed(draw.randint(1, 4)) for _ in range(80)]
    below = [changed(draw.randint(26, 32)) for _ in range(80)]
    sets = [{tuple(words[i : i + 2]) for i in range(len(words) - 1)} for words in (text.split() for text in below + near)]
    want = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j in range(i):
            if 5 * len(one & sets[j]) >= 4 * len(one | sets[j]):
                old, new = sorted((want[i], want[j]), reverse=True)
                want = [new if label == old else label for label in want]

    compared = []
    similar = near_dedup._similar

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return similar(pairs, *rest)

    monkeypatch.setattr(near_dedup, "_similar", counted)
    docs = spark.createDataFrame(list(enumerate(below + near)), "doc_id long, text string")
    found = {row["doc_id"]: row["component_id"] for row in near_dedup.mark_near_duplicates(docs, width=2, percent=80).collect()}
    assert found == dict(enumerate(want)) and len(set(want)) > 40
    # The leader, the greatest id, is a near copy here; led by one of the others, the near copies would be compared pairwise.
    # Of 80 * 80 pairs between both groups and 3,160 within the second, few are left to compare.
    assert compared[1] < 500
