"""Pack tokenised documents into training sequences as vector bin packing.

A piece of a document takes tokens, one segment and loss-bearing tokens from a
sequence, which has a limit on each. Each sequence takes the piece whose demands
have the largest dot product with what is left of it; where none fits whole, a
piece is cut to fill the gap.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
LENGTH = 4096
MAX_SEGMENTS = 64
# Tokens or pieces gathered before packing; a fifth of the tokens stays, so that later sequences have a choice.
POOL_TOKENS, POOL_PIECES = 1_000_000, 4_000
CACHED_WORDS = 1_200_000
BAR = "\x01"
# Punctuation that ends words; what ends a special token, like > or ], isn't here.
MARKS = b"!\"#$%&'()*+,-./:;=?@~"

SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> Callable[[str], bytes]:
    """A function from a text to its ids, as little-endian unsigned 32-bit integers.

    The tokenizer never joins characters across white space, so a text's ids are
    those of its white-space-separated chunks in turn, and chunks are remembered
    from text to text. Nor does it join a letter or digit to punctuation after it, so
    a word is encoded once, whatever follows it.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    from tokenizers import Tokenizer

    encode = Tokenizer.from_str(tokenizer).encode_batch_fast
    known: dict[bytes, bytes] = {}
    [bar] = encode([BAR], add_special_tokens=False)
    mark = BAR.encode()

    def learn(new: list[bytes]) -> None:
        """Encode many chunks as one text, with a mark between them that none contains."""
        marked = [chunk for chunk in new if mark in chunk] if mark in b" ".join(new) else []
        plain = [chunk for chunk in new if mark not in chunk] if marked else new
        [found] = encode([(b" %b " % mark).join(plain).decode()], add_special_tokens=False)
        ids = np.array(found.ids, dtype="<u4")
        ends = [*(4 * np.flatnonzero(ids == bar.ids[0])).tolist(), 4 * len(ids)] if len(bar.ids) == 1 else []
        if len(ends) == len(plain):
            start, ids = 0, ids.tobytes()
            for chunk, end in zip(plain, ends, strict=True):
                known[chunk] = ids[start:end]
                start = end + 4
        else:
            marked = new  # a vocabulary that uses the mark's id for something else too
        if marked:
            for chunk, found in zip(marked, encode([c.decode() for c in marked], add_special_tokens=False), strict=True):
                known[chunk] = np.array(found.ids, dtype="<u4").tobytes()

    def learn_words(new: set[bytes]) -> None:
        """Encode chunks, those that end in punctuation as a word and its marks."""
        parts, cut = set(), []
        for chunk in new:
            word = chunk.rstrip(MARKS)
            # An ASCII letter or digit, or a Latin-1 letter: others may turn into several characters.
            if len(word) < len(chunk) and (word[-1:].isalnum() or word[-2:-1] == b"\xc3" and word[-1] not in b"\x97\xb7"):
                marks = chunk[len(word) :]
                cut.append((chunk, word, marks))
                parts.update((word, marks))
            else:
                parts.add(chunk)
        if unknown := parts.difference(known):
            learn(list(unknown))
        for chunk, word, marks in cut:
            known[chunk] = known[word] + known[marks]

    def ids(text: str) -> bytes:
        if len(known) > CACHED_WORDS:
            known.clear()
        chunks = text.encode().split()  # bytes split at ASCII white space only
        if new := set(chunks).difference(known):
            learn_words(new)
        return b"".join(map(known.__getitem__, chunks))

    return ids


def fill(demands: np.ndarray, limits: np.ndarray, keep: int = 0) -> tuple[list[list[tuple[int, int, int]]], np.ndarray]:
    """Pack pieces into sequences until at most ``keep`` tokens are left over.

    ``demands`` holds tokens and loss-bearing tokens per piece; the latter are
    its last ones. ``limits`` holds tokens, segments and loss-bearing tokens per
    sequence. Returns the sequences, each a list of (piece, start, end), and how
    many tokens of each piece have been placed.
    """
    tokens, loss = demands[:, 0].copy(), demands[:, 1].copy()
    placed = np.zeros(len(tokens), dtype=np.int64)
    sequences = []
    while tokens.sum() > keep:
        room, sequence = limits.astype(np.int64), []
        while room.min() > 0 and tokens.any():
            fits = (tokens > 0) & (tokens <= room[0]) & (loss <= room[2])
            if room[1] == 1:  # the last segment has to fill the sequence
                fits &= tokens == room[0]
            if fits.any():
                share = tokens * (room[0] / limits[0] ** 2) + room[1] / limits[1] ** 2 + loss * (room[2] / limits[2] ** 2)
                piece = int(np.where(fits, share, -1.0).argmax())
                size = tokens[piece]
            else:
                piece = int(tokens.argmax())
                size = min(tokens[piece], room[0], tokens[piece] - loss[piece] + room[2])
            borne = max(0, size - (tokens[piece] - loss[piece]))
            sequence.append((piece, int(placed[piece]), int(placed[piece] + size)))
            placed[piece] += size
            tokens[piece] -= size
            loss[piece] -= borne
            room -= (size, 1, borne)
        sequences.append(sequence)
    return sequences, placed


def _powers_of_two(sequence: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Cut a part-filled sequence into ones whose lengths are powers of two."""
    left, cut = sum(end - start for _, start, end in sequence), []
    pieces = list(sequence)
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        cut.append([])
        while room:
            piece, start, end = pieces.pop(0)
            size = min(room, end - start)
            cut[-1].append((piece, start, start + size))
            room -= size
            if start + size < end:
                pieces.insert(0, (piece, start + size, end))
    return cut


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int = END_ID,
    length: int = LENGTH,
    max_segments: int = MAX_SEGMENTS,
    max_loss: int | None = None,
    prompt: str | None = None,
    position: str | None = None,
) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``length`` tokens.

    Returns one row per piece: doc_id, start (its document's ids before it),
    length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and
    offset (in its sequence). A document is its text's ids and ``end_id``. A
    sequence has at most ``max_segments`` pieces and ``max_loss`` loss-bearing
    tokens; ``prompt`` names a column with the number of leading tokens that bear
    no loss (null or absent: all do). ``position`` names a column of whole numbers with
    each document's place in training; it adds ``position``, the earliest place of
    the documents in a piece's sequence.

    Tasks pack what they read. Only a task's last sequence is short; it is cut
    into lengths that are powers of two, which need no padding. A null or empty
    text is its ``end_id`` alone. Repeated rows are packed as often as they occur.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    limits = np.array([length, max_segments, max_loss or length], dtype=np.int64)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = _encoder(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        number = TaskContext.get().partitionId() << 33
        pool: list[list] = []  # doc_id, ids, tokens placed so far, leading tokens without loss, position

        def flush(keep: int) -> pd.DataFrame:
            nonlocal number, pool
            rows = []
            sizes = np.array([len(ids) // 4 for _, ids, *_ in pool])
            before = np.array([placed for _, _, placed, *_ in pool])
            free = np.array([max(0, free - placed) for _, _, placed, free, _ in pool])
            left = sizes - before
            sequences, done = fill(np.column_stack([left, np.maximum(left - free, 0)]), limits, keep)
            if not keep and sequences:
                sequences += _powers_of_two(sequences.pop())
            for sequence in sequences:
                offset, earliest = 0, min(pool[piece][4] for piece, _, _ in sequence)
                for piece, start, stop in sequence:
                    doc_id, ids, placed, *_ = pool[piece]
                    part = ids[4 * (placed + start) : 4 * (placed + stop)]
                    rows.append((doc_id, placed + start, stop - start, part, len(ids) // 4, number, offset, earliest))
                    offset += stop - start
                number += 1
            pool = [[d, ids, placed + int(n), *rest] for (d, ids, placed, *rest), n in zip(pool, done, strict=True) if 4 * (placed + n) < len(ids)]
            frame = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "position"])
            return frame.astype({"doc_id": "Int64"})

        held = 0
        for batch in batches:
            for doc_id, text, free, at in zip(*(batch[name] for name in ("doc_id", "text", "free", "at")), strict=True):
                ids = encode(text) + end
                pool.append([None if pd.isna(doc_id) else int(doc_id), ids, 0, int(free), int(at)])
                held += len(ids) // 4
                if held > POOL_TOKENS or len(pool) > POOL_PIECES:
                    yield flush(held // 5)
                    held = sum(len(ids) // 4 - placed for _, ids, placed, *_ in pool)
        if pool:
            yield flush(0)

    free = F.coalesce(F.col(prompt), F.lit(0)) if prompt else F.lit(0)
    place = F.coalesce(F.col(position), F.lit((1 << 63) - 1)).cast("long") if position else F.lit(0).cast("long")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), free.cast("long").alias("free"), place.alias("at"))
    packed = rows.mapInPandas(pack, f"{SCHEMA}, position long")
    return packed if position else packed.drop("position")


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document in packed training sequences, with a checksum of its ids."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_file)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
