"""Scoring texts with a word bigram model kept in Elias-Fano tries.

The model smooths bigrams with a Dirichlet prior on the word frequencies:
p(w|v) = (c(v,w) + m p(w)) / (c(v) + m).  Its logarithm splits into a part that
needs only counts of w and a part that needs only the count of v, so a text's
score is a sum over words that can be taken wherever the counts of a word lie.

Occurrences are dealt to shards by word, packed per block of texts; a shard counts
the training occurrences, builds its part of the trie from them and scores all
occurrences with it.  One shuffle therefore serves both training and scoring, and
no part of the model is sent to every task.  Words with more occurrences than a
shard should hold are dealt by their context as well, and pairs of word and context
with too many by their block; shards are told the exact counts of both.

A trie has two levels, words and the contexts they were seen in.  Each is an
Elias-Fano sequence: low bits packed, high bits in unary.  A context's key begins
with its word's rank, so the unary bits lead from a word to its own contexts and
the search for a context starts there.  Probabilities are quantised to 16 bits.
The levels lie in a mapped file that vanishes with the task.
"""

from __future__ import annotations

import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentscope.llm.text import blocks, split_words
from patentscope.session import checkpointed

# Weight of the word frequencies, in occurrences of the context.
PRIOR = 1000.0
# Mass given to each word, and to all unknown words together, beyond its count.
SMOOTHING = 0.1
SHARD_TOKENS = 4_000_000
BLOCK_CHARS = 8_000_000
BLOCK_TEXTS = 1 << 15
# Words held back from one shard; others have under a 65,536th of all tokens each.
MOST_SPLIT_WORDS = 1 << 16
BEGIN, END = np.uint64(1), np.uint64(2)
LEVELS = 65_535
PACKED_AT_ONCE = 1 << 16


def _mapped(array: np.ndarray) -> np.ndarray:
    if not array.size:
        return array
    file = tempfile.TemporaryFile()
    array.tofile(file)
    file.flush()
    return np.memmap(file, array.dtype, "r", shape=array.shape)


def _packed(values: np.ndarray, low: int) -> np.ndarray:
    """The ``low`` lowest bits of each value, one after another.  Bits are spread
    out for ``PACKED_AT_ONCE`` values at a time, a number that fills whole bytes."""
    places = np.arange(low, dtype=np.uint64)
    parts = []
    for at in range(0, len(values), PACKED_AT_ONCE):
        part = values[at:at + PACKED_AT_ONCE, None]
        parts.append(np.packbits(((part >> places) & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little"))
    return np.concatenate(parts) if parts else np.zeros(0, np.uint8)


class EliasFano:
    """A sorted sequence of distinct unsigned numbers."""

    def __init__(self, values: np.ndarray):
        n, top = len(values), int(values[-1]) + 1 if len(values) else 1
        self.n, self.low = n, np.uint64(min(56, max(0, (top // max(n, 1)).bit_length() - 1)))
        low = int(self.low)
        self.lows = _mapped(np.append(_packed(values, low), np.zeros(9, np.uint8)))
        highs = (values >> self.low).astype(np.int64)
        unary = np.zeros(-(-(n + (top >> low) + 2) // 64) * 64, np.uint8)
        unary[highs + np.arange(n)] = 1
        words = np.packbits(unary, bitorder="little").view("<u8")
        self.highs = _mapped(words)
        self.zeros = _mapped(np.append(0, np.cumsum(64 - np.bitwise_count(words).astype(np.int64))))

    def _zero(self, k: np.ndarray) -> np.ndarray:
        """Position of the k-th zero (from 0) among the unary bits."""
        word = np.searchsorted(self.zeros, k, side="right") - 1
        left = k - self.zeros[word]
        bits = ~self.highs[word]
        at = np.zeros(len(k), np.uint64)
        for width in (32, 16, 8, 4, 2, 1):  # halve the word until the zero stands alone
            part = (bits >> at) & np.uint64((1 << width) - 1)
            count = np.bitwise_count(part)
            after = left >= count
            left = left - np.where(after, count, 0)
            at = at + np.where(after, width, 0).astype(np.uint64)
        return word * 64 + at.astype(np.int64)

    def _lows(self, at: np.ndarray) -> np.ndarray:
        """The low bits of the members ``at``."""
        windows = np.ndarray(len(self.lows) - 8, "<u8", np.asarray(self.lows), strides=(1,))
        place = at * int(self.low)
        return (windows[place >> 3] >> (place & 7).astype(np.uint64)) & np.uint64((1 << int(self.low)) - 1)

    def find(self, x: np.ndarray) -> np.ndarray:
        """The rank of each ``x``, or -1 where it is not in the sequence."""
        rank = np.full(len(x), -1)
        if not self.n:
            return rank
        high = (x >> self.low).astype(np.int64)
        ok = np.flatnonzero(high < self.zeros[-1] - 1)
        high, want = high[ok], x[ok] & np.uint64((1 << int(self.low)) - 1)
        # Members with a smaller high part come before that part's first bit.
        begin = np.where(high > 0, self._zero(np.maximum(high - 1, 0)) - high + 1, 0)
        stop = self._zero(high) - high
        # Members with equal high parts are in the order of their low bits.
        live, last = np.flatnonzero(begin < stop), stop.copy()
        while len(live):
            middle = (begin[live] + stop[live]) >> 1
            less = self._lows(middle) < want[live]
            begin[live] = np.where(less, middle + 1, begin[live])
            stop[live] = np.where(less, stop[live], middle)
            live = live[begin[live] < stop[live]]
        there = np.flatnonzero(begin < last)
        there = there[self._lows(begin[there]) == want[there]]
        rank[ok[there]] = begin[there]
        return rank


class Quantised:
    """Numbers kept as one of ``LEVELS`` steps between the least and the most."""

    def __init__(self, values: np.ndarray):
        self.least = values.min() if len(values) else 0.0
        self.step = ((values.max() - self.least) / LEVELS if len(values) else 0.0) or 1.0
        self.codes = _mapped(np.rint((values - self.least) / self.step).astype(np.uint16))

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return self.least + self.codes[at] * self.step


class Trie:
    """Words with their log probability, and contexts with that of the word after
    them, before the context's own share is taken off."""

    def __init__(self, words, counts, pair_words, pair_contexts, pair_counts, tokens: float):
        self.words = EliasFano(words)
        chance = (counts + SMOOTHING) / tokens
        self.alone = Quantised(np.log10(chance))
        ranks = np.searchsorted(words, pair_words)
        self.pairs = EliasFano(ranks.astype(np.uint64) << np.uint64(32) | pair_contexts)
        self.after = Quantised(np.log10(pair_counts / PRIOR + chance[ranks]))
        self.unknown = np.log10(SMOOTHING / tokens)

    def score(self, words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        result = np.full(len(words), self.unknown)
        rank = self.words.find(words)
        known = np.flatnonzero(rank >= 0)
        result[known] = self.alone[rank[known]]
        pair = self.pairs.find(rank[known].astype(np.uint64) << np.uint64(32) | contexts[known])
        seen = pair >= 0
        result[known[seen]] = self.after[pair[seen]]
        return result


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, word, context) of every token: 64-bit word hashes, then one end."""
    owner, names, which = split_words(texts)
    words = np.fromiter(map(xxhash.xxh64_intdigest, names), np.uint64, len(names))[which]
    at = np.searchsorted(owner, np.arange(len(texts)), side="right")
    owner, words = np.insert(owner, at, np.arange(len(texts))), np.insert(words, at, END)
    before = np.roll(words, 1)
    before[before == END] = BEGIN
    return owner, words, before


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): training occurrences of each word hash in ``docs`` (text,
    training), the end of a text counted as a word."""
    def of_batches(batches):
        for block in blocks(batches, BLOCK_CHARS, BLOCK_TEXTS):
            words, n = np.unique(_tokens(block.column("text"))[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return docs.where("training").select("text").mapInArrow(of_batches, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


def pair_counts(docs: DataFrame, words: np.ndarray) -> DataFrame:
    """(pair, n): training occurrences of each of ``words`` (sorted) by context, in
    ``docs`` (text, training); ``pair`` is the word's rank, then the context."""
    def of_batches(batches):
        for block in blocks(batches, BLOCK_CHARS, BLOCK_TEXTS):
            _, found, before = _tokens(block.column("text"))
            at = np.minimum(np.searchsorted(words, found), len(words) - 1)
            some = words[at] == found
            pairs, n = np.unique(_pair(at[some], _mix(before[some])), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(n)], ["pair", "n"])

    return docs.where("training").select("text").mapInArrow(of_batches, "pair long, n long").groupBy("pair").agg(
        F.sum("n").alias("n"))


def _pair(rank: np.ndarray, context: np.ndarray) -> np.ndarray:
    return rank.astype(np.uint64) << np.uint64(32) | context


def _mix(x: np.ndarray) -> np.ndarray:
    return (x * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)


def _deal(docs: DataFrame, shards: int, split: np.ndarray, parts: np.ndarray, pairs: np.ndarray, pair_parts: np.ndarray) -> DataFrame:
    """Packed occurrences by shard and block; one row per block, its roster,
    carries the ids instead."""
    def of_batches(batches):
        task = TaskContext.get().partitionId()
        for number, block in enumerate(blocks(batches, BLOCK_CHARS, BLOCK_TEXTS)):
            name = (task << 32) + number
            owner, words, before = _tokens(block.column("text"))
            flag = np.where(block.column("training").to_numpy(zero_copy_only=False), BLOCK_TEXTS, 0).astype(np.uint16)
            contexts = _mix(before).astype(np.uint32)
            shard = _mix(words)
            if len(split):
                at = np.minimum(np.searchsorted(split, words), len(split) - 1)
                shard += np.where(split[at] == words, contexts % parts[at], 0).astype(np.uint64)
                if len(pairs):
                    pair = _pair(at, contexts)
                    place = np.minimum(np.searchsorted(pairs, pair), len(pairs) - 1)
                    salt = _mix(np.array([name], np.uint64)) % pair_parts[place]
                    shard += np.where((split[at] == words) & (pairs[place] == pair), salt, 0).astype(np.uint64)
            shard = (shard % np.uint64(shards)).astype(np.int32)
            order = np.lexsort((words, shard))
            owner, words, contexts, shard = (owner.astype(np.uint16) | flag[owner])[order], words[order], contexts[order], shard[order]
            cuts = np.concatenate(([0], np.flatnonzero(np.diff(shard)) + 1, [len(shard)]))
            packed = []
            for a, b in zip(cuts[:-1], cuts[1:]):
                new = np.flatnonzero(np.append(True, words[a + 1:b] != words[a:b - 1]))
                packed.append((words[a:b][new].tobytes(), np.diff(np.append(new, b - a)).astype(np.uint32).tobytes(),
                               contexts[a:b].tobytes(), owner[a:b].tobytes()))
            ids = pa.BufferOutputStream()
            roster = block.select(["id", "training"])
            with pa.ipc.new_stream(ids, roster.schema) as out:
                out.write_batch(roster)
            rows = [(int(s), name, *p, None) for s, p in zip(shard[cuts[:-1]], packed)]
            rows.append((name % shards, name, None, None, None, None, ids.getvalue().to_pybytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int32(), pa.int64(), *[pa.binary()] * 5))], ["shard", "block", "words", "runs", "contexts", "owners", "roster"])

    return docs.mapInArrow(of_batches, "shard int, block long, words binary, runs binary, contexts binary, owners binary, roster binary")


def score_texts(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text",
                shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """One row per row of ``docs``: id, ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (smoothed word
    frequencies alone) and ``score`` (the bigram model), both log10.

    Rows where ``training`` is true are learned from; null counts as false.
    Words are separated by ASCII white space and A-Z lower-cased; each text ends
    with one more token.  A null text counts as empty.  Without training rows
    every word is unknown."""
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"),
                       F.coalesce(training, F.lit(False)).alias("training"))
    counts = checkpointed(word_counts(rows))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    texts = counts.where(F.col("word") == int(END)).select("n").first()
    begins = texts["n"] if texts else 0
    mass = total + SMOOTHING * (distinct + 1)
    shards = max(1, -(-total // shard_tokens))
    many = F.greatest(F.lit(shard_tokens // 4), F.lit(total // MOST_SPLIT_WORDS))
    large = counts.where(F.col("n") > many).collect()  # at most MOST_SPLIT_WORDS rows
    split = np.array([r["word"] for r in large], np.int64).view(np.uint64)
    order = np.argsort(split)
    split, exact = split[order], np.array([r["n"] for r in large], np.int64)[order]
    parts = -(-exact * 4 // shard_tokens).astype(np.uint32)
    # No more pairs than words can have so many occurrences.
    large = pair_counts(rows, split).where(F.col("n") > many).orderBy("pair").collect() if len(split) else []
    hot, hot_exact = np.array([r["pair"] for r in large], np.uint64), np.array([r["n"] for r in large], np.int64)
    hot_parts = -(-hot_exact * 4 // shard_tokens).astype(np.uint64)

    def of_shard(table: pa.Table) -> pa.Table:
        packed = table.filter(pc.is_valid(table["words"]))
        column = lambda name, kind: [np.frombuffer(x.as_buffer(), kind) for x in packed[name]]
        heads, runs = column("words", np.uint64), column("runs", np.uint32)
        contexts, owners = column("contexts", np.uint32), column("owners", np.uint16)
        out = table.filter(pc.is_valid(table["roster"])).select(["block", "roster"])
        out = [out.append_column("sums", pa.nulls(len(out), pa.binary()))]
        if heads:
            names, which = np.unique(np.concatenate(heads), return_inverse=True)
            word = np.repeat(which, np.concatenate(runs)).astype(np.uint64)
            owner = np.concatenate(owners)
            learned = owner >= BLOCK_TEXTS
            pairs, pair = np.unique(word << np.uint64(32) | np.concatenate(contexts), return_inverse=True)
            seen = np.bincount(pair, learned, len(pairs))
            known = np.bincount(word.astype(np.int64), learned, len(names))
            if len(split):
                at = np.minimum(np.searchsorted(split, names), len(split) - 1)
                known = np.where(split[at] == names, exact[at], known)
                if len(hot):
                    of = (pairs >> np.uint64(32)).astype(np.int64)
                    ranked = _pair(at[of], pairs & np.uint64(0xFFFFFFFF))
                    place = np.minimum(np.searchsorted(hot, ranked), len(hot) - 1)
                    seen = np.where((split[at] == names)[of] & (hot[place] == ranked), hot_exact[place], seen)
            used, kept = known > 0, seen > 0
            owners_of = names[(pairs >> np.uint64(32)).astype(np.int64)]
            hashes = (pairs & np.uint64(0xFFFFFFFF))
            trie = Trie(names[used], known[used], owners_of[kept], hashes[kept], seen[kept], mass)
            score = trie.score(owners_of, hashes)[pair]
            # As a context, a word shares its occurrences with the prior.
            share = np.where(names == END, 0.0, -np.log10(known / PRIOR + 1))
            word = word.astype(np.int64)
            score += share[word]
            base = np.log10(known + SMOOTHING)[word]
            at, sums = 0, []
            for part in owners:
                here = slice(at, at + len(part))
                at += len(part)
                texts, index = np.unique(part & (BLOCK_TEXTS - 1), return_inverse=True)
                values = [np.bincount(index, x, len(texts)) for x in (None, used[word[here]], base[here], score[here])]
                sums.append(np.rec.fromarrays([texts, *values], dtype=SUMS).tobytes())
            out.append(pa.table({"block": packed["block"], "roster": pa.nulls(len(packed), pa.binary()), "sums": pa.array(sums, pa.binary())}))
        return pa.concat_tables([t.cast(out_schema) for t in out])

    out_schema = pa.schema({"block": pa.int64(), "roster": pa.binary(), "sums": pa.binary()})
    kind = docs.schema[id_column].dataType.simpleString()

    def of_block(table: pa.Table) -> pa.Table:
        roster = next(x.as_buffer() for x in table["roster"] if x.is_valid)
        texts = pa.ipc.open_stream(roster).read_all()
        n = len(texts)
        sums = np.concatenate([np.frombuffer(x.as_buffer(), SUMS) for x in table["sums"] if x.is_valid])
        tokens, known, base, score = (np.bincount(sums["text"], sums[f], n) for f in ("tokens", "known", "base", "score"))
        return pa.table({"id": texts["id"], "held_out": pc.invert(texts["training"]),
                         "n_tokens": tokens.astype(np.int64), "n_known": known.astype(np.int64),
                         "train_tokens": np.full(n, total), "base_score": base - tokens * np.log10(mass),
                         "score": score - np.log10(begins / PRIOR + 1)})

    scored = _deal(rows, shards, split, parts, hot, hot_parts).groupBy("shard").applyInArrow(of_shard, "block long, roster binary, sums binary")
    return scored.groupBy("block").applyInArrow(of_block, (
        f"id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )).withColumnRenamed("id", id_column)


SUMS = np.dtype([("text", "<u2"), ("tokens", "<u4"), ("known", "<u4"), ("base", "<f8"), ("score", "<f8")])
