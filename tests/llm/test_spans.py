"""Personal data and secrets against plain pattern matching; all data here is made up."""

from __future__ import annotations

import hashlib
import random
import re

from tessera.llm import personal_data, secrets_scan


def luhn(digits):
    total = 0
    for k, d in enumerate(map(int, reversed(digits))):
        total += d if k % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


def personal_by_pattern(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return [f"{kind}:{m.start()}:{m.end()}" for kind, pattern, fits in kinds for m in re.finditer(pattern, text or "") if fits(m)]


def secrets_by_pattern(text):
    kinds = [("assign", r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
             ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16), ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 32)]
    found = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, pattern, fits) in enumerate(kinds)
             for m in re.finditer(pattern, text or "") if fits(m)]
    return [s for _, _, s in sorted(found)]


def made_up_texts():
    rng = random.Random(2)
    parts = ["a@b.co", "_x@d-e.f.g", "@", "é\U0001f600", " ", "\n", "1.2.3.4", "256.1.1.1", ".5", "4111 1111 1111 1111", "-", "1",
             "+1 (555) 555-5555", "+", "007.0.000.1", "token=", "secret: ", "token", ":", "abcdefgh9", "AKIA", "ABCD2345EFGH", "deadbeef" * 4, "PASSWORD = '"]
    return [None, "", "x" * 50_000, "1" * 20_000, "a." * 5_000 + "@"] + [
        "".join(rng.choice(parts) for _ in range(rng.randrange(1, 14))) for _ in range(600)]


def check(spark, tmp_path, query, by_pattern):
    texts = made_up_texts()
    frame = spark.createDataFrame(list(enumerate(texts)) + [(None, "a@b.co"), (None, "a@b.co")], "doc_id long, text string")
    frame.write.parquet(str(tmp_path / "documents.parquet"))
    got = query(spark, str(tmp_path)).collect()
    assert len(got) == len(texts) + 2
    for r in got:
        if r.doc_id is not None:
            want = by_pattern(texts[r.doc_id])
            assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), texts[r.doc_id]
            assert set(want) <= set(r.spans.split(",")) | {""}


def test_known_personal_data(spark, tmp_path):
    check(spark, tmp_path, personal_data.document_personal_data, personal_by_pattern)


def test_known_secrets(spark, tmp_path):
    check(spark, tmp_path, secrets_scan.document_secrets, secrets_by_pattern)


def test_context_reveals_unknown_identifiers(spark):
    seeds = [f"please ring +1 (555) 555-01{k} now" for k in range(10, 16)]
    rows = [(k, t) for k, t in enumerate([*seeds, "please ring X9876543 now", "we saw X9876543 and B7654321 there", None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.find_personal_data(docs, "doc_id").collect()}
    assert found[6] == ["found"] and found[7] == ["found"] and found[0] == ["phone"] and found[8] == []
    clean = personal_data.without_personal_data(docs)
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert texts[0] == "please ring <phone> now" and texts[7] == "we saw <found> and B7654321 there" and texts[8] is None
    assert personal_data.without_personal_data(docs.limit(0)).count() == 0


def found_after(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: [s.kind for s in r.spans] for r in personal_data.find_personal_data(docs, "doc_id").collect()}


def test_context_may_touch_the_identifier(spark):
    """Phone numbers and identifiers are made up."""
    seeds = [f"{sign}+1 (555) 555-01{k} now" for sign in ("tel:", "see (", "a fax:") for k in range(10, 15)]
    found = found_after(spark, [*seeds, "tel:X9876543 now", "see (B7654321) now", "fax: C1234567", "tel D7654321"])
    assert [found[len(seeds) + k] for k in range(4)] == [["found"], ["found"], ["found"], []]
    # Mostly followed by other things, the same context says nothing.
    found = found_after(spark, [*seeds[:5], *["tel:none"] * 9, "tel:X9876543 now"])
    assert found[14] == []


def test_discovery_goes_on_while_it_finds(spark):
    """Each made-up word is trusted only through what the one before it revealed."""
    texts = [f"ring +1 (555) 555-01{k} now" for k in range(10, 16)]
    words = ["ring", "dial", "call", "page", "text", "wire", "mail"]
    for n, (word, following) in enumerate(zip(words, words[1:])):
        texts += [f"{w} X{n}98765{k} now" for k in range(3) for w in (word, following)]
    found = found_after(spark, [*texts, "mail Y1234567 now"])
    assert found[len(texts)] == ["found"]


def test_random_keys_are_told_from_writing(spark):
    rng = random.Random(4)
    letters = secrets_scan.ALPHABETS[-1]
    plain = "the committee of neighbouring municipalities discussed transportation "
    rows = [(k, plain * 3 + "".join(rng.choice(letters) for _ in range(48)) + " end") for k in range(60)]
    rows += [(100 + k, plain * 3 + "Donaudampfschifffahrtsgesellschaftskapitaen end") for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: len(r.spans) for r in secrets_scan.find_secrets(docs, "doc_id").collect()}
    assert sum(found[k] for k in range(60)) >= 45
    assert sum(found[100 + k] for k in range(60)) == 0


def test_random_keys_of_every_alphabet_and_length_are_found(spark):
    """The keys are made up."""
    rng = random.Random(5)
    base62 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    plain = "the committee of neighbouring municipalities discussed transportation " * 22
    rows = [(k, plain + "".join(rng.choice(base62 + signs) for _ in range(length)) + " end")
            for signs, length in (("", 40), ("", 300), ("+/", 600), ("-_", 600)) for k in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sum(len(r.spans) > 0 for r in secrets_scan.find_secrets(docs, "doc_id").collect()) >= 392


def test_context_words_of_any_length(spark):
    """The identifiers and the long word are made up."""
    word = "x" * 200
    found = found_after(spark, [*[f"{word} +1 (555) 555-01{k} now" for k in range(10, 16)], f"{word} X9876543 now"])
    assert found[6] == ["found"]


def test_texts_with_very_many_matches(spark):
    """Addresses are made up; some spans overlap or touch."""
    text = "".join(f"é{k}@b.co, " for k in range(20_000))
    docs = spark.createDataFrame([(1, text), (2, "1.2.3.4@b.co " * 700)], "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs, "doc_id").collect()}
    assert [text[s.start:s.end] for s in spans[1]] == [f"{k}@b.co" for k in range(20_000)]
    clean = {r.doc_id: r.text for r in personal_data.without_personal_data(docs).collect()}
    assert clean == {1: "é<email>, " * 20_000, 2: "<ip> " * 700}


def test_lists_of_keys_do_not_hide_keys(spark):
    """The keys are made up."""
    rng = random.Random(6)
    key = lambda: "".join(rng.choice(secrets_scan.ALPHABETS[6]) for _ in range(40))
    plain = "the committee of neighbouring municipalities discussed transportation "
    rows = [(k, plain * 3 + key() + " end") for k in range(60)]
    rows += [(100 + k, plain + "\n".join(key() for _ in range(20))) for k in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: len(r.spans) for r in secrets_scan.find_secrets(docs, "doc_id").collect()}
    assert sum(found[k] for k in range(60)) >= 57
    assert sum(found[100 + k] for k in range(50)) >= 950
