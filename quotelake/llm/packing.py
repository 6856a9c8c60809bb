"""Packing token sequences: sum-of-squares placement of documents into windows.

Documents arrive one by one. Full windows are cut off first; the rest of a
document goes as a whole into the partly filled window, or a new one, that leaves
the smallest sum of squares of the numbers of windows at each fill level. That
keeps many different gaps open, so that the next rest finds one it fills exactly.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import re
import struct
from collections.abc import Iterator

from pyspark.sql import DataFrame

#: Partly filled windows that a task keeps; beyond that it cuts their documents anew into full ones.
OPEN_WINDOWS = 4096
#: Words whose ids a task remembers, and the characters that such a word may have.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 150_000, 64
#: Runs of white space from this length on are left to the vocabulary's full tokenizer; the one by ranks fails on very long ones.
LONG_SPACE = 100_000
#: How byte-level vocabularies of this kind split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Windows:
    """Windows of ``length`` tokens, of which some are open at each fill level.

    Pieces are (document, first token, ids as bytes). ``place`` and ``finish``
    return closed windows as lists of pieces.
    """

    def __init__(self, length: int):
        import numpy as np

        self.length = length
        self.open = [[] for _ in range(length)]  # by fill level, each window a list of pieces
        self.count = np.zeros(length + 1, dtype="int64")  # the same, as numbers; level 0 and full windows count nothing

    def place(self, piece: tuple) -> list[list[tuple]]:
        import numpy as np

        size = len(piece[2]) // 4
        count, top = self.count, self.length - size
        change = 2 * count[size:] + 1  # one window more at the level reached, from each level 0..top
        change[-1] = 0  # a full window leaves the array
        change[1:] += 1 - 2 * count[1 : top + 1]
        usable = count[: top + 1] > 0
        usable[0] = True
        level = int(np.where(usable, change, np.iinfo("int64").max).argmin())
        window = self.open[level].pop() if level else []
        count[level] -= level > 0
        window.append(piece)
        if level + size == self.length:
            return [window]
        self.open[level + size].append(window)
        count[level + size] += 1
        return self.recut(keep_rest=True) if count.sum() > OPEN_WINDOWS else []

    def recut(self, keep_rest: bool) -> list[list[tuple]]:
        """All open windows' pieces, one after another, cut into full windows.

        The rest stays open, or goes into windows whose lengths are powers of two.
        """
        pieces = [p for level in reversed(self.open) for window in level for p in window]
        left = sum(len(p[2]) for p in pieces) // 4
        self.__init__(self.length)
        closed, window, room = [], [], 0
        for document, start, ids in pieces:
            while ids:
                if not room:
                    room = self.length if left >= self.length else left if keep_rest else 1 << (left.bit_length() - 1)
                    left, window = left - room, []
                    closed.append(window)
                part, ids = ids[: 4 * room], ids[4 * room :]
                window.append((document, start, part))
                start, room = start + len(part) // 4, room - len(part) // 4
        if keep_rest and closed and (level := sum(len(p[2]) for p in closed[-1]) // 4) < self.length:
            self.open[level].append(closed.pop())
            self.count[level] = 1
        return closed


@functools.cache
def encoder(ranks_file: str) -> Encoder:
    """One encoder for all tasks that a worker process runs."""
    return Encoder(ranks_file)


class Encoder(dict):
    """Token ids of texts as little-endian 32-bit numbers, with a memory of words.

    The tokenizer splits a text before every single space that stands between two
    other characters, so words are encoded alone and give the same ids. Texts with
    special tokens or very long white space go as a whole to the full tokenizer, which
    is slower and only loaded for them. Its file stands beside ``ranks_file`` and
    has the same name but for its ending, ``.json``.
    """

    BREAK = re.compile(r"(?<=\S) (?=\S)")

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.full_file = os.path.splitext(ranks_file)[0] + ".json"
        with open(self.full_file, encoding="utf-8") as file:
            special = [token["content"] for token in json.load(file)["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.long_space = re.compile(rf"\s{{{LONG_SPACE}}}")
        self.tokenizer = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    @functools.cached_property
    def full(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.full_file)

    def ids(self, text: str) -> bytes:
        ids = self.tokenizer.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        ids = self.ids(" " + word)
        if len(self) < REMEMBERED_WORDS and len(word) <= REMEMBERED_LENGTH:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if self.special.search(text) or len(text) >= LONG_SPACE and self.long_space.search(text):
            ids = self.full.encode(text, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)
        first, *words = self.BREAK.split(text)
        return self.ids(first) + b"".join(map(self.__getitem__, words))


def pack(docs: DataFrame, ranks_file: str | None = None, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Packs documents into sequences of ``length`` tokens.

    ``docs`` has ``doc_id`` and ``text``. A document's tokens are those of
    ``ranks_file``, a byte-level vocabulary (default: ``byte_bpe_50k.tiktoken`` in the
    folder that the environment variable TOKENIZER_DIR names), and ``end_id``. Every
    executor needs that file and the ``.json`` file of the same vocabulary beside it. Returns a row per piece of a document: ``doc_id``, ``start`` (tokens
    of its document before it), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` (tokens before it in its sequence) and ``tokens``, its ids as
    little-endian 32-bit numbers. Every token lies in exactly one piece.

    Each partition packs what it reads, in one pass, without a shuffle. It holds
    ``OPEN_WINDOWS`` windows at most. What is open at its end is cut anew into
    full sequences and a few whose lengths are powers of two, so nothing is padded.

    Null and empty texts are one ``end_id``. Repeated rows are packed each. An
    empty table gives an empty result.
    """
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    id_type = docs.schema["doc_id"].dataType
    schema = f"doc_id {id_type.simpleString()}, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyspark import TaskContext
        from pyspark.sql.pandas.types import to_arrow_type

        kinds = [to_arrow_type(id_type), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"]
        encode, windows = encoder(path).encode, Windows(length)
        sequence = TaskContext.get().partitionId() << 33
        end = end_id.to_bytes(4, "little")

        def rows(closed: list) -> Iterator[tuple]:
            nonlocal sequence
            for window in closed:
                offset = 0
                for (doc_id, total), start, ids in window:
                    yield doc_id, start, len(ids) // 4, total, sequence, offset, ids
                    offset += len(ids) // 4
                sequence += 1

        def table(out: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*out)) if out else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, type=k) for c, k in zip(columns, kinds)], names=names)

        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part, out = batch.slice(at, 512), []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = encode(text or "") + end
                    document = (doc_id, len(ids) // 4)
                    whole = len(ids) // (4 * length) * length
                    for start in range(0, whole, length):
                        out += rows([[(document, start, ids[4 * start : 4 * (start + length)])]])
                    if len(ids) > 4 * whole:
                        out += rows(windows.place((document, whole, ids[4 * whole :])))
                yield table(out)
        yield table(list(rows(windows.recut(keep_rest=False))))

    return docs.select("doc_id", "text").mapInArrow(run, schema)
