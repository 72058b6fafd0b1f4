"""Language model, line model and page language on made-up texts."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest

from tessera.llm import page_language, quality_model


def exhaustive_chances(odds, step):
    n, total, good = len(odds), 0.0, np.zeros(len(odds))
    for labels in np.ndindex(*[2] * n):
        weight = math.exp(sum(o for o, y in zip(odds, labels) if y) + sum(step[a, b] for a, b in zip(labels, labels[1:])))
        total += weight
        good += weight * np.array(labels)
    return good / total


def test_line_chances_equal_all_labellings():
    rng = np.random.default_rng(1)
    odds, step = rng.normal(size=(2, 6)), rng.normal(size=(2, 2))
    used = np.array([[True] * 6, [True] * 4 + [False] * 2])
    chances, _ = quality_model._chances(odds * used, step, used)
    assert np.allclose(chances[0], exhaustive_chances(odds[0], step))
    assert np.allclose(chances[1, :4], exhaustive_chances(odds[1, :4], step))


def test_quality_of_held_out_texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeinorst") for _ in range(rng.randrange(2, 9)))
    def text(good):
        lines = [" ".join(word() for _ in range(12)) + "." for _ in range(rng.randrange(2, 9))]
        if not good:
            lines[rng.randrange(len(lines))] = " ".join([word()] * 40)
        return "\n".join(lines)
    labels = np.array([rng.random() < 0.8 for _ in range(500)], float)
    texts = [text(y) for y in labels]
    model = quality_model.LineModel().fit(texts[:350], labels[:350])
    right = (model.scores(texts[350:]) >= 0.5) == labels[350:]
    assert right.mean() > 0.93
    odd = model.scores([None, "", "\n" * 30_000, "x" * 100_000])
    assert odd[0] == odd[1] and ((odd >= 0) & (odd <= 1)).all()
    assert quality_model.LineModel().fit(texts[:3], np.ones(3)).scores(["a"])[0] == 0.5


def test_page_language_uses_every_kind_of_evidence(spark):
    english, german = "the house and the garden with them ", "das haus und der garten mit ihnen "
    training = spark.createDataFrame([(english * 9, "en"), (german * 9, "de"), (None, "de"), ("x", None)], "text string, lang string")
    pages = [(k, f"https://a.example.de/{k}", f"<html lang='de'><p>{german}</p>", "x") for k in range(20)]
    pages += [(30 + k, f"http://b.example.com/{k}", f"<html><script>{german}</script><p>{english}</p>", "x") for k in range(20)]
    pages += [(90, "https://a.example.de/none", None, "x"), (91, "https://b.example.com/none", "<html lang=en>", "x"),
              (92, None, f'<html lang="de">{german}', "x"), (92, None, f'<html lang="de">{german}', "x")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, language string")
    got = [(r.page_id, r.language) for r in page_language.identify(frame, training, "page_id").collect()]
    assert len(got) == len(pages)
    assert dict(got) == {k: "de" if k < 30 or k in (90, 92) else "en" for k, *_ in pages}
    assert page_language.identify(frame.limit(0), training, "page_id").count() == 0
    assert page_language.identify(frame, training.limit(0), "page_id").where("language is null").count() == len(pages)


def test_pages_written_with_entities(spark):
    """Numeric entities stand for the same letters."""
    russian, german = "дом и сад стоят у реки ", "das haus und der garten mit ihnen "
    training = spark.createDataFrame([(russian * 9, "ru"), (german * 9, "de")], "text string, lang string")
    coded = "".join(f"&#{ord(c)};" if c != " " else c for c in russian)
    pages = spark.createDataFrame([(1, None, f"<p>{russian}</p>"), (2, None, f"<p>{coded}</p>"), (3, None, f"<p>{german}</p>")],
                                  "page_id long, url string, html string")
    assert {r.page_id: r.language for r in page_language.identify(pages, training, "page_id").collect()} == {1: "ru", 2: "ru", 3: "de"}


def test_every_labelled_language_is_learned(spark):
    """The languages are made up: each writes in two letters of its own."""
    letters = [chr(0x4E00 + k) for k in range(220)]
    text = {k: f"{letters[2 * k]}{letters[2 * k + 1]} " * 30 for k in range(105)}
    training = spark.createDataFrame([(t, f"l{k:03}") for k, t in text.items()], "text string, lang string")
    learned, model = page_language.trigram_model(training)
    assert learned == [f"l{k:03}" for k in text]
    assert [int(model[:, page_language.trigram_slots(t)].sum(1).argmax()) for t in text.values()] == list(text)
