"""Rule measures against a direct reading of their definitions."""

from __future__ import annotations

import random
import re

from tessera.llm import quality_rules as rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_definition(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    inside = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    dup = sum(x in lines[:k] for k, x in enumerate(lines))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), dup, len(inside))


def test_measures_follow_their_definitions():
    rng = random.Random(5)
    texts = [None, "", "\n \n", "a a a a", "a b c a b c", "é ü\x1cx\n\né ü\x1cx", "x\n x\nx \nx"]
    texts += ["".join(rng.choice(["a", "b", "É", " ", "\n", "#", " "]) for _ in range(rng.randrange(80)))
              for _ in range(300)]
    for text in texts:
        assert rules.measure_text(text)[:6] == by_definition(text)


def test_ledger_policies_and_ablation(spark):
    clean = " ".join(f"word{k}" for k in range(60))
    rows = [(1, clean, "a"), (2, None, "b"), (3, "x y z " * 40, "c"), (4, clean.replace(" ", "### "), "d"),
            (None, clean.upper(), "e"), (1, clean, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, failed string")
    kept = rules.keep_passing(docs)
    assert kept.columns == docs.columns
    assert [r.failed for r in kept.collect()] == ["a", "a"]
    entries = rules.ledger(docs.drop("failed"))
    counts = {r.rule: (r.failed, r.only) for r in rules.ablation(entries, "full").collect()}
    assert counts == {"few_words": (1, 1), "repeated_words": (1, 1), "symbols": (1, 1),
                      "duplicate_lines": (0, 0), "long_words": (0, 0), "capitals": (1, 1)}
    assert entries.where(rules.passes("basic")).count() == 4
    assert rules.keep_passing(docs.limit(0)).count() == 0
