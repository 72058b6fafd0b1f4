"""Packing tokenised documents into training sequences of balanced attention cost.

The cost of a piece of ``n`` tokens is ``n + n * n / quadratic_at``: linear
layers plus attention within the piece.  Pieces go in descending length to the
cheapest sequence that still has room for them.  Each task packs its own
stream of documents in blocks, so nothing is shuffled and memory is bounded by
the block.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_documents
from tessera.session import ship_package

SEQUENCE_TOKENS = 4096
SEPARATOR_ID = 2
QUADRATIC_AT = 4096      # piece length at which attention costs as much as the linear layers
BLOCK_SEQUENCES = 512    # sequences packed together
LINE_WORDS = 100         # new words encoded as one text
CACHED_WORDS = 1_000_000   # distinct words whose ids a worker remembers

PIECES = ("start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


class WordTokenizer:
    """Token ids by whitespace-separated word, each distinct word encoded once.

    Holds for tokenizers that drop white space and ignore the case of A-Z.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        self._encode = Tokenizer.from_str(definition).encode_batch
        self._ids: dict[bytes, bytes] = {}

    def _learn(self, words: list[bytes]):
        """Encode words as lines of many, which costs half as much as one by one, and cut the ids by word."""
        lines = [[w.decode() for w in words[at:at + LINE_WORDS]] for at in range(0, len(words), LINE_WORDS)]
        known = iter(words)
        for line, found in zip(lines, self._encode([" ".join(line) for line in lines], add_special_tokens=False)):
            ids = np.array(found.ids, "<u4").tobytes()
            starts = np.array([start for start, _ in found.offsets])
            last = 0
            for end in np.searchsorted(starts, np.cumsum([len(w) + 1 for w in line])).tolist():
                self._ids[next(known)] = ids[4 * last:4 * end]
                last = end

    def ids(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        split = [(t or "").encode().lower().split() for t in texts]
        if len(self._ids) > CACHED_WORDS:
            self._ids.clear()
        unseen = set().union(*split).difference(self._ids)
        # A full stop or comma after a letter is a token of its own, so the word before it is looked up instead.
        stems = {w: w[:-1] for w in unseen if w[-1:] in b".," and w[-2:-1].isalpha()}
        new = list(({stems.get(w, w) for w in unseen} | {b".", b","}) - self._ids.keys())
        for at in range(0, len(new), 10_000):
            self._learn(new[at:at + 10_000])
        self._ids.update((w, self._ids[stem] + self._ids[w[-1:]]) for w, stem in stems.items())
        get = self._ids.__getitem__
        return [b"".join(map(get, words)) for words in split]


@lru_cache(maxsize=1)
def tokenizer_of(definition: str) -> WordTokenizer:
    """The tokenizer of this Python worker, kept from task to task with the words it knows."""
    return WordTokenizer(definition)


def sequence_sizes(tokens: int, full: int = SEQUENCE_TOKENS) -> list[int]:
    """Full sequences, then a remainder cut at powers of two, which need no padding."""
    rest = tokens % full
    return [full] * (tokens // full) + [1 << b for b in range(full.bit_length(), -1, -1) if rest >> b & 1]


def pack(pieces: list[tuple[int, int, int]], sizes: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Assign (document, start, length) pieces to sequences of the given sizes.

    Longest pieces first, each to the cheapest sequence with room for it.  A
    piece that fits nowhere is cut: its head fills the roomiest sequence and
    its tail is placed again.  ``sizes`` sum to the pieces' tokens, so every
    sequence ends up full.  Returns (document, start, length, sequence, offset).
    """
    room, cost = np.array(sizes), np.zeros(len(sizes))
    placed = []
    for doc, start, length in sorted(pieces, key=lambda p: -p[2]):
        while length:
            at = int(np.where(room >= length, cost, np.inf).argmin())
            if room[at] < length:
                at = int(room.argmax())
            part = min(length, int(room[at]))
            placed.append((doc, start, part, at, sizes[at] - int(room[at])))
            room[at] -= part
            cost[at] += part + part * part / QUADRATIC_AT
            start, length = start + part, length - part
    return placed


def _pack_rows(definition: str, keys: list[str], text_col: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = tokenizer_of(definition)
        next_id = TaskContext.get().partitionId() << 40
        block = SEQUENCE_TOKENS * BLOCK_SEQUENCES
        rows, ids, pieces, tokens = [], [], [], 0

        def flush(last: bool):
            """Pack what is waiting; unless it is the last block, carry over what fills no sequence."""
            nonlocal rows, ids, pieces, tokens, next_id
            carry = 0 if last else tokens % SEQUENCE_TOKENS
            later = []
            while carry:
                doc, start, length = pieces.pop()
                part = min(carry, length)
                later.append((doc, start + length - part, part))
                if length > part:
                    pieces.append((doc, start, length - part))
                carry -= part
            sizes = sequence_sizes(sum(p[2] for p in pieces))
            placed = pack(pieces, sizes)
            out = pd.DataFrame([rows[p[0]] for p in placed], columns=keys)
            out["start"] = [p[1] for p in placed]
            out["length"] = [p[2] for p in placed]
            out["ids_crc32"] = [zlib.crc32(ids[d][4 * s:4 * (s + n)]) for d, s, n, _, _ in placed]
            out["doc_tokens"] = [len(ids[p[0]]) // 4 for p in placed]
            out["sequence_id"] = [next_id + p[3] for p in placed]
            out["offset"] = [p[4] for p in placed]
            next_id += len(sizes)
            kept = sorted({p[0] for p in later})
            place = {doc: k for k, doc in enumerate(kept)}
            rows, ids = [rows[d] for d in kept], [ids[d] for d in kept]
            pieces = [(place[d], s, n) for d, s, n in reversed(later)]
            tokens = sum(p[2] for p in pieces)
            return out

        end = np.array([SEPARATOR_ID], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                found = tokenizer.ids(part[text_col].tolist())
                for row, doc_ids in zip(part[keys].itertuples(index=False, name=None), found):
                    doc_ids += end
                    pieces.append((len(rows), 0, len(doc_ids) // 4))
                    rows.append(row)
                    ids.append(doc_ids)
                    tokens += len(doc_ids) // 4
                    if tokens >= block:
                        yield flush(last=False)
        if pieces:
            yield flush(last=True)
    return run


def read_definition(spark: SparkSession, path: str) -> str:
    """A tokenizer file's JSON text, read where the application runs."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def pack_documents(docs: DataFrame, tokenizer: str, keys: tuple[str, ...] = ("doc_id",),
                   text_col: str = "text") -> DataFrame:
    """Tokenise and pack ``docs``; one row per piece.

    ``tokenizer`` is the path of a tokenizer's JSON file; its text (a few MB) is sent
    with the tasks.  Every document ends in one separator token, so an empty
    or null text is a single token.  Repeated rows are packed as documents of
    their own; an empty table gives no pieces.  The rows of one input partition
    are packed together: the partition's last tokens form short sequences at
    powers of two, so nothing is padded.
    """
    ship_package(docs.sparkSession)
    schema = ", ".join(f"`{k}` {docs.schema[k].dataType.simpleString()}" for k in keys)
    rows = docs.select(*keys, F.col(text_col).alias("__text"))
    return rows.mapInPandas(_pack_rows(read_definition(docs.sparkSession, tokenizer), list(keys), "__text"),
                            f"{schema}, {PIECES}")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's tokens, packed into sequences of 4096."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_documents(spark, data_dir), path)
