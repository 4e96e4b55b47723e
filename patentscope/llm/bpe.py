"""Byte-level BPE encoding and decoding.

Texts are cut into pieces as the GPT-2 split pattern does, but without a regex
engine.  Every code point gets a class from a table, a look at its neighbour
turns classes into symbols, and a small automaton says where a piece begins.
Its transitions are functions from state to state, and composing functions is
associative: the automaton runs through all blocks of a batch side by side for
every possible starting state, the blocks' results are chained, and a second run
from the now known states marks the boundaries.

Pieces are looked up in a cache of merged pairs.  Decoding gathers the tokens'
bytes from one table by their offsets.
"""

from __future__ import annotations

import base64
import functools
import heapq
import sys
import unicodedata
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTER, NUMBER, OTHER, BLANK, SPACE = range(5)
# Symbols: the first three classes, then white space inside a run, a space that
# joins the next piece, other white space before a piece, an apostrophe that may
# begin a contraction of two or three characters, and the gap between texts.
IN_RUN, JOINS, ALONE, SHORT, LONG, GAP = range(3, 9)
# States: nothing open, an open run of each kind, after a joining space, and one
# or two letters of a contraction to come.
CLOSED, LETTERS, NUMBERS, OTHERS, BLANKS, JOINED, ONE_LEFT, TWO_LEFT = range(8)
STATES = 8
# White space other than the plain space, as Unicode defines it.
WHITE = [*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CHARS_AT_ONCE = 1 << 19
CACHED_PIECES = 200_000
LONG_PIECE = 100
NO_PAIR = 1 << 40


@functools.cache
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8)
    table[WHITE] = BLANK
    table[32] = SPACE
    return table


@functools.cache
def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """(next state, begins a piece) by symbol and state."""
    follow = np.zeros((9, STATES), np.intp)
    begins = np.ones((9, STATES), bool)
    for symbol, run in ((LETTER, LETTERS), (NUMBER, NUMBERS), (OTHER, OTHERS), (IN_RUN, BLANKS)):
        follow[symbol] = run
        begins[symbol, run] = False
        begins[symbol, JOINED] = symbol == IN_RUN
    follow[LETTER, ONE_LEFT], follow[LETTER, TWO_LEFT] = CLOSED, ONE_LEFT
    begins[LETTER, [ONE_LEFT, TWO_LEFT]] = False
    follow[JOINS], follow[ALONE], follow[GAP] = JOINED, CLOSED, CLOSED
    for symbol, left in ((SHORT, ONE_LEFT), (LONG, TWO_LEFT)):
        follow[symbol] = left
        follow[symbol, [OTHERS, JOINED]] = OTHERS  # part of a run of other characters
        begins[symbol, [OTHERS, JOINED]] = False
    return follow, begins


def piece_starts(code: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    """Where pieces begin among the code points of texts that are joined with one
    character at each of ``gaps``; every gap is a piece of its own."""
    kind = _classes()[code]
    kind[gaps] = GAP
    after = np.append(kind[1:], GAP)
    symbol = kind.copy()
    white = (kind == SPACE) | (kind == BLANK)
    last = white & (after < BLANK)
    symbol[white] = IN_RUN
    symbol[last & (kind == SPACE)] = JOINS
    symbol[last & (kind == BLANK)] = ALONE
    quotes = np.flatnonzero(code == ord("'"))
    one, two = code[np.minimum(quotes + 1, len(code) - 1)], code[np.minimum(quotes + 2, len(code) - 1)]
    symbol[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    for a, b in ("re", "ve", "ll"):
        symbol[quotes[(one == ord(a)) & (two == ord(b))]] = LONG

    follow, begins = _automaton()
    flat = follow.ravel()
    width = max(1, int(len(code) ** 0.5) // 2)
    rows = -(-len(code) // width)
    blocks = np.full(rows * width, GAP, np.uint8)
    blocks[:len(code)] = symbol
    steps = np.ascontiguousarray(blocks.reshape(rows, width).T).astype(np.intp) * STATES
    ends = np.broadcast_to(np.arange(STATES), (rows, STATES))
    for step in steps:
        ends = flat.take(step[:, None] + ends)
    entry, state = [], CLOSED
    for end in ends.tolist():
        entry.append(state)
        state = end[state]
    state, marks = np.array(entry), np.empty((width, rows), bool)
    for k, step in enumerate(steps):
        at = step + state
        marks[k] = begins.take(at)
        state = flat.take(at)
    return np.flatnonzero(marks.T.ravel()[:len(code)])


class PieceCache(dict):
    """Token ids by piece; a missing piece is merged pair by pair."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) >= CACHED_PIECES:
            self.clear()
        ids = self[piece] = self.merge(piece.encode())
        return ids

    def merge(self, piece: bytes) -> tuple[int, ...]:
        ranks = self.ranks
        if piece in ranks:
            return (ranks[piece],)
        if len(piece) > LONG_PIECE:
            return self.merge_long(piece)
        parts = [piece[i:i + 1] for i in range(len(piece))]
        pairs = [ranks.get(piece[i:i + 2], NO_PAIR) for i in range(len(piece) - 1)]
        while pairs and (best := min(pairs)) != NO_PAIR:
            i = pairs.index(best)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], NO_PAIR)
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], NO_PAIR)
        return tuple([ranks[part] for part in parts])

    def merge_long(self, piece: bytes) -> tuple[int, ...]:
        """The same by a heap: long runs take time n log n instead of n^2."""
        ranks, n = self.ranks, len(piece)
        end = list(range(1, n + 1))  # of the part that begins here; 0 once it is merged away
        before = list(range(-1, n))
        pairs = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(n - 1) if piece[i:i + 2] in ranks]
        heapq.heapify(pairs)
        while pairs:
            _, i, stop = heapq.heappop(pairs)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue  # one of the two has been merged since
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                if (rank := ranks.get(piece[i:end[stop]])) is not None:
                    heapq.heappush(pairs, (rank, i, end[stop]))
            if i and (rank := ranks.get(piece[before[i]:stop])) is not None:
                heapq.heappush(pairs, (rank, before[i], stop))
        return tuple(ranks[piece[i:end[i]]] for i in range(n) if end[i])


@functools.lru_cache(2)
def _vocabulary(lines: bytes) -> tuple[PieceCache, np.ndarray, np.ndarray]:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    offsets = np.concatenate(([0], np.cumsum([len(t) for t in tokens])))
    return PieceCache(ranks), np.frombuffer(b"".join(tokens), np.uint8), offsets


def _gather(values: np.ndarray, begin: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices of ``values`` at ``begin`` with ``lengths``, end to end."""
    return values[np.repeat(begin - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())]


def encode_texts(texts: list[str], lines: bytes) -> pa.ListArray:
    """Token ids of each text."""
    cache = _vocabulary(lines)[0]
    joined = "\n".join(texts) + "\n"
    code = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    gaps = np.cumsum([len(t) + 1 for t in texts]) - 1
    starts = piece_starts(code, gaps)
    # The pieces as one Arrow array over the texts' bytes; each distinct piece is
    # looked up once.
    width = 1 + (code >= 0x80).astype(np.int32) + (code >= 0x800) + (code >= 0x10000)
    at = np.append((np.cumsum(width) - width)[starts], width.sum()).astype(np.int32)
    pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(at), pa.py_buffer(joined.encode())).dictionary_encode()
    found = [cache[piece] for piece in pieces.dictionary.to_pylist()]
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    which = pieces.indices.to_numpy()
    lengths = sizes[which]
    edges = np.searchsorted(starts, gaps)
    lengths[edges] = 0
    ids = _gather(np.fromiter(chain.from_iterable(found), np.int32), (np.cumsum(sizes) - sizes)[which], lengths)
    offsets = np.append(0, np.cumsum(lengths)[edges]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))


def decode_ids(ids: np.ndarray, lines: bytes) -> bytes:
    _, table, offsets = _vocabulary(lines)
    return _gather(table, offsets[ids], offsets[ids + 1] - offsets[ids]).tobytes()


def _rank_lines(df: DataFrame, ranks_path: str):
    """The rank file, read once where the job is planned; a vocabulary has a
    fixed size."""
    with open(ranks_path, "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ids) per row of ``docs``: the token ids of its text by the rank file,
    without special tokens.  Null and empty texts have no tokens."""
    lines = _rank_lines(docs, ranks_path)

    def of_batches(batches):
        for batch in batches:
            texts, at = batch.column(1).to_pylist(), 0
            while at < len(texts):
                stop, chars = at, 0
                while stop < len(texts) and (stop == at or chars + len(texts[stop]) <= CHARS_AT_ONCE):
                    chars += len(texts[stop])
                    stop += 1
                yield pa.RecordBatch.from_arrays([batch.column(0)[at:stop], encode_texts(texts[at:stop], lines.value)],
                                                 ["id", "ids"])
                at = stop

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")))
    return rows.mapInArrow(of_batches, f"id {kind}, ids array<int>").withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes its ``ids`` stand for."""
    lines = _rank_lines(encoded, ranks_path)

    @F.arrow_udf("binary")
    def bytes_of(ids: pa.Array) -> pa.Array:
        return pa.array([decode_ids(x.values.to_numpy(), lines.value) if x.is_valid else None for x in ids], pa.binary())

    return encoded.withColumn("decoded", bytes_of("ids"))
