"""Collocations against plain counting, and tries that burst and spill."""

from __future__ import annotations

import random
import re
from collections import Counter

from shoplens.llm import collocations, phrase_trie


def by_plain_counting(rows, minimum, covered, top):
    counts, words = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, 5):
                counts.update((lang, *found[i : i + size]) for i in range(len(found) - size + 1))
    kept = {}
    frequent = {phrase: a for phrase, a in counts.items() if len(phrase) > 2 and a >= minimum}
    for (lang, *phrase), a in frequent.items():
        cuts = []
        for k in range(1, len(phrase)):
            l, r = counts[lang, *phrase[:k]], counts[lang, *phrase[k:]]
            cuts.append((2_000_000 * a // (l + r), k, l, r))
        kept[lang, *phrase] = min(cuts)
    for (lang, *longer), a in frequent.items():
        for size in range(2, len(longer)):
            for i in range(len(longer) - size + 1):
                inner = (lang, *longer[i : i + size])
                if 100 * a >= covered * counts[inner]:
                    kept.pop(inner, None)
    out = []
    for lang in words:
        mine = [(-score, -counts[p], " ".join(p[1:]).encode(), l, r) for p, (score, _, l, r) in kept.items() if p[0] == lang]
        for rank, (score, a, phrase, l, r) in enumerate(sorted(mine)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, words[lang], -score))
    return sorted(out)


def test_equals_plain_counting(spark):
    pick = random.Random(5)
    vocabulary = ["Tea", "tea", "of", "the", "Ärger", "x'y", "a-b", "new", "york", "city"]
    marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "!"]
    texts = ["".join(pick.choice(vocabulary) + pick.choice(marks) for _ in range(pick.randrange(60))) for _ in range(150)]
    rows = [(pick.choice(["en", "de", None]), text) for text in texts]
    rows += [("en", None), ("en", ""), ("fr", " \t.\n"), ("en", "new york city " * 3000), *rows[:20]]
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], "lang string, text string, count int, phrase int")
    found = collocations.collocations(docs.repartition(3), minimum=4, covered=80, top=40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == by_plain_counting(rows, 4, 80, 40)


def test_tasks_that_let_go_early_count_the_same(spark):
    docs = spark.createDataFrame([("en", "a b c a b. " * n) for n in range(9)] + [("de", "a b c")] * 5, "lang string, text string")
    found, expected = (sorted(map(tuple, collocations.phrase_counts(docs, 1, held=held).collect())) for held in (3, 10**6))
    assert found == expected and len(found) > 10


def test_a_spilled_trie_loses_no_phrase(monkeypatch):
    monkeypatch.setattr(phrase_trie, "BURST", 50)
    trie = phrase_trie.PhraseTrie()
    words = [f"w{i % 97}" for i in range(5000)]
    for start in range(0, 5000, 40):
        trie.add(" ".join(words[start : start + 40]).encode())
    found = Counter()
    for keep in (200, 50, 0):
        run = list(trie.spill(7, keep))
        assert run and trie.size <= keep
        assert [bucket for bucket, _, _ in run] == sorted({bucket for bucket, _, _ in run})
        for _, phrases, counts in run:
            for phrase, count in zip(phrases.to_pylist(), counts.tolist()):
                found[phrase.decode()] += count
    expected = Counter()
    for start in range(0, 5000, 40):
        part = words[start : start + 40]
        expected.update(" ".join(part[i : i + n]) for n in range(1, 5) for i in range(41 - n))
    assert found == expected


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(docs).collect() == []
