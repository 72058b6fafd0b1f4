"""Fingerprints of made-up texts: order, edits, ties and odd rows."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from tessera.llm import fingerprints


def sums(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = fingerprints.fingerprints(frame, ["id"], "text").collect()
    return {r.id: (r.exact, {(x + 2**39) >> 40: (x + 2**39) % 2**40 - 2**39 for x in r.likeness}) for r in got}


def test_paragraphs_add_up_in_any_order(spark):
    a, b, c = "Mary went home, slowly.", "another considerable paragraph of text", ""
    got = sums(spark, [f"{a}\n{b}\n{c}", f"{c}\n{a}\n{b}", f"{a}\n{b}", c, f"{b}{a}", ""])
    assert got[0] == got[1] != got[2]
    assert got[3] == got[5]
    # Inserting a paragraph adds its own fingerprint.
    assert got[0][0] == [(x + y) % 2**32 for x, y in zip(got[2][0], got[3][0])]
    lanes = {k: got[2][1].get(k, 0) + got[3][1].get(k, 0) for k in {*got[2][1], *got[3][1]}}
    assert got[0][1] == {k: v for k, v in lanes.items() if v}
    assert got[4][0] != got[2][0]


def test_phrases_end_alike_wherever_they_are_searched(spark):
    """Made-up lines: leaving out the ends without blanks where no such letters are changes nothing."""
    lines = ["", " ", "a considerable  amount, of text\tby élé day", "тут моя речь", "กขคงจ ฉช a big dog", "天地玄黄，宇宙 洪荒 big dog", "のん big、 dog", "😀 big 😀 dog"]
    frame = spark.createDataFrame([(line,) for line in lines], "line string")
    whole = F.split("line", f"{fingerprints.PHRASE_END}|{fingerprints.UNSPACED_END}", -1)
    got = frame.select(fingerprints.phrases(F.col("line")).alias("phrases"), whole.alias("whole")).collect()
    assert all(r.phrases == r.whole for r in got), got
    assert len(got[4].phrases) > 3 and len(got[5].phrases) > 3


def test_edited_copies_follow_the_ring_of_ids(spark, tmp_path):
    long = {k: "\n".join(f"paragraph {k} number {n} speaks about something_{k * n % 97}." for n in range(60)) for k in (3, 9)}
    rows = [(9, long[9]), (3, long[3]), (5, "éa"), (5, "éa"), (None, None), (5, "zz"), (-4, "x")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = fingerprints.edited_documents(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    half = len(long[3]) // 2
    assert by_id[3].edited_sha256 == sha(long[3][:len(long[3]) - half] + "x")       # -4 follows 3
    assert by_id[None].edited_sha256 == sha("") and by_id[None].n_chars == 0
    assert by_id[-4].edited_sha256 == sha("x")
    assert len({r.edited_sha256 for r in got if r.doc_id == 5 and r.n_chars == 2}) == 2
    assert by_id[-4].near_edited == by_id[None].near_edited == 1
    assert by_id[3].near_edited > 0.5 > by_id[3].near_next
    assert fingerprints.edited_documents(spark, str(tmp_path)).where(F.col("near_edited").between(0, 1)).count() == len(rows)


def test_likeness_of_half_kept_texts(spark):
    """Any writing has enough phrases to tell how much of it is kept; the texts are made up."""
    rng = random.Random(8)
    short = ["the", "cat", "sat", "on", "a", "mat", "by", "day", "and", "we", "go", "to", "see", "it", "run", "up", "hill",
             "he", "her", "sea", "boat", "wind", "old", "long", "in", "no", "if", "then", "red", "blue", "tree", "fish", "bird", "song"]
    writing = {"chinese": lambda: "".join(chr(rng.randrange(0x4E00, 0x9F00)) for _ in range(1000)),
               "thai": lambda: "".join(chr(rng.randrange(0x0E01, 0x0E2F)) for _ in range(1000)),
               "short words": lambda: " ".join(rng.choice(short) for _ in range(600)),
               "prose": lambda: " ".join("".join(rng.choices("adeiklnorstu", k=5)) + "," * (k % 8 == 7) for k in range(600))}
    rows = []
    for name, text in writing.items():
        a, b = text(), text()
        half = len(a) // 2
        rows += [(name, 0, a), (name, 1, a[:len(a) - half] + b[:half]), (name, 2, text())]
    marks = fingerprints.fingerprints(spark.createDataFrame(rows, "name string, side int, text string"), ["name", "side"], "text").cache()
    sides = [marks.where(F.col("side") == k).select("name", F.struct("exact", "likeness").alias(f"s{k}")) for k in range(3)]
    got = sides[0].join(sides[1], "name").join(sides[2], "name").select(
        "name", fingerprints.likeness("s0", "s1").alias("half"), fingerprints.likeness("s0", "s2").alias("other")).collect()
    assert len(got) == 4
    assert all(0.35 < r.half < 0.75 and r.other < 0.35 for r in got), got
