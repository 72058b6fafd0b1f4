"""Packing rebuilt token by token from its pieces."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tessera.llm import packing

DEFINITION = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up texts with odd white space, case and combining marks.
ODD = ["", None, "  ", "Don't STOP now İİ Ä K\x1cx", "a" * 9000, "é É\x85b ΟΔΟΣ Σ",
       "word " * 5000, "<|endoftext|> we'll 12345 \U0001f600\U0001f600"]


def test_word_ids_equal_whole_text_ids():
    plain = Tokenizer.from_file(DEFINITION)
    with open(DEFINITION, encoding="utf-8") as file:
        by_word = packing.WordTokenizer(file.read())
    for text, ids in zip(ODD, by_word.ids(ODD)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_pieces_rebuild_every_document_without_padding(spark):
    rows = [(k, t) for k, t in enumerate(ODD * 40)] + [(None, "no id"), (3, "repeated id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    pieces = packing.pack_documents(docs, DEFINITION).collect()
    plain = Tokenizer.from_file(DEFINITION)
    want = {k: [*plain.encode(t or "", add_special_tokens=False).ids, 2] for k, t in rows if k not in (None, 3)}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc, ids in want.items():
        at = 0
        for p in sorted(by_doc[doc], key=lambda p: p.start):
            part = np.array(ids[at:at + p.length], "<u4").tobytes()
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(part))
            at += p.length
        assert at == len(ids)
    for parts in by_sequence.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 4096 and at & (at - 1) == 0


def test_costs_are_balanced():
    rng = np.random.default_rng(0)
    pieces = [(k, 0, int(n)) for k, n in enumerate(rng.integers(20, 900, 4000))]
    placed = packing.pack(pieces, packing.sequence_sizes(sum(p[2] for p in pieces)))
    cost = defaultdict(float)
    for _, _, n, sequence, _ in placed:
        cost[sequence] += n + n * n / packing.QUADRATIC_AT
    full = [c for s, c in cost.items()][:-12]
    assert max(full) / min(full) < 1.1


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), DEFINITION).count() == 0
