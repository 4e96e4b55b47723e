"""Phrases whose words occur together more often than apart.

Every place in the corpus starts a word sequence, its suffix, and a phrase occurs as
often as suffixes begin with it.  The suffixes (up to five words within a piece of
text) are dealt to shards by their leading words, and a shard sorts pointers to them
with a multikey quicksort: a partition of pointers with equal words so far is one
phrase and its size is the count.  Partitions below the least count are abandoned, so
most of a shard is never sorted to the end.

Suffixes go by their first word.  Words that a shard could not hold alone are no route:
such a suffix goes by the words up to its first rarer one.  Phrases of frequent words
only are then counted in several shards and summed afterwards.

A phrase is no more frequent than its words.  The frequent words of the corpus are
therefore counted first and marked in a bit table of fixed size, and suffixes end before
the first word that isn't marked.  A rare word that shares a bit with a frequent one
costs space and changes no count.

Words are compared by 64-bit hashes that include the language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patentscope.llm.text import blocks
from patentscope.session import checkpointed

LONGEST = 5
BLOCK_CHARS = 4_000_000
SHARD_SUFFIXES = 2_000_000
# Words that are no route alone; others have under a 65,536th of all words each.
MOST_SPLIT_WORDS = 1 << 16
TABLE_BITS = 26
# Suffixes name the most frequent words by numbers of two bytes: 0 is the end of a
# suffix and the last number any other word.
OTHER = (1 << 16) - 1
MOST_CODES = OTHER - 1


def _words(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """The words of a block of texts: (language index and spelling index of each
    distinct word, spellings, index of each word among the distinct ones, number of the
    piece that each word is in)."""
    data = np.frombuffer(b"\n".join(x.as_buffer() for x in block.column("text")).lower() + b"\n", np.uint8)
    broken = (data >= 10) & (data <= 13)
    for mark in b".,;:!?":
        broken |= data == mark
    edges = np.flatnonzero(np.diff(~(broken | (data == 32) | (data == 9)), prepend=False))
    starts = edges[::2]
    runs = pa.LargeBinaryArray.from_buffers(pa.large_binary(), max(len(edges) - 1, 0), [
        None, pa.py_buffer(edges.astype(np.int64) if len(edges) else np.zeros(1, np.int64)), pa.py_buffer(data)])
    coded = runs.take(pa.array(np.arange(0, len(runs), 2))).dictionary_encode()
    spelled = coded.indices.to_numpy().astype(np.int64)
    langs = block.column("lang").dictionary_encode()
    sizes = pc.binary_length(block.column("text")).to_numpy().astype(np.int64) + 1
    lang = langs.indices.to_numpy()[np.searchsorted(np.cumsum(sizes), starts, side="right")]
    pairs, which = np.unique(lang * np.int64(len(coded.dictionary)) + spelled, return_inverse=True)
    piece = np.cumsum(broken, dtype=np.int32)[starts]
    of_lang, of_word = np.divmod(pairs, max(len(coded.dictionary), 1))
    return langs.dictionary.take(pa.array(of_lang)), coded.dictionary.take(pa.array(of_word)), which, piece


def _hashes(langs: pa.Array, words: pa.Array) -> np.ndarray:
    """A number above 0 for each word of its language."""
    named = zip(langs.to_pylist(), words.to_pylist())
    return np.fromiter((xxhash.xxh64_intdigest(lang.encode() + b"\0" + word) or 1 for lang, word in named),
                       np.uint64, len(words))


def word_counts(docs: DataFrame) -> DataFrame:
    """(id, lang, word, n): occurrences of each word in ``docs`` (lang, text)."""
    def of_batches(batches):
        for block in blocks(batches, BLOCK_CHARS):
            langs, words, which, _ = _words(block)
            n = np.bincount(which, minlength=len(words))
            yield pa.RecordBatch.from_arrays([pa.array(_hashes(langs, words).view(np.int64)), langs, words.cast(pa.string()),
                                              pa.array(n)], ["id", "lang", "word", "n"])

    counted = docs.mapInArrow(of_batches, "id long, lang string, word string, n long")
    return counted.groupBy("id", "lang", "word").agg(F.sum("n").alias("n"))


def _bit_table(words: DataFrame) -> np.ndarray:
    """Which values the low ``TABLE_BITS`` bits of the ids in ``words`` take, as bits.
    The table has the same size for any number of words."""
    at = F.col("id").bitwiseAND(F.lit((1 << TABLE_BITS) - 1))
    filled = words.select(F.shiftright(at, 5).alias("place"), F.expr(f"shiftleft(1L, cast(id & 31 as int))").alias("bit"))
    rows = filled.groupBy("place").agg(F.bit_or("bit").alias("bits")).toPandas()
    table = np.zeros(1 << (TABLE_BITS - 5), np.uint32)
    table[rows["place"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).astype(np.uint32)
    return table


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _among(values: np.ndarray, some: np.ndarray) -> np.ndarray:
    """Which of ``values`` are in the sorted ``some``."""
    if not len(some):
        return np.zeros(values.shape, bool)
    return some[np.minimum(np.searchsorted(some, values), len(some) - 1)] == values


def _packed(columns: list[np.ndarray], common: np.ndarray) -> tuple[bytes, bytes]:
    """Suffixes as numbers of two bytes, which are places in the sorted ``common``
    counted from 1, and in their order the words that are not in there."""
    words = np.stack(columns)
    known = _among(words, common)
    codes = np.where(known, np.searchsorted(common, words) + 1, np.where(words > 0, OTHER, 0))
    return codes.astype(np.uint16).tobytes(), words[codes == OTHER].tobytes()


def _unpacked(codes: bytes, others: bytes, common: np.ndarray) -> np.ndarray:
    codes = np.frombuffer(codes, np.uint16).reshape(LONGEST, -1)
    other = codes == OTHER
    words = np.append(np.uint64(0), common)[np.where(other, 0, codes)]
    words[other] = np.frombuffer(others, np.uint64)
    return words


def _suffixes(docs: DataFrame, table: np.ndarray, common: np.ndarray, split: np.ndarray, shards: int) -> DataFrame:
    """(shard, codes, others, n): suffixes of two words and more, each block's equal
    ones once with their number, in ``LONGEST`` columns, 0 after the end.

    Words are named by their places in ``common``, so that a suffix takes equal space
    however many shards there are."""
    def of_batches(batches):
        for block in blocks(batches, BLOCK_CHARS):
            langs, names, which, piece = _words(block)
            ids = _hashes(langs, names)
            low = ids & np.uint64((1 << TABLE_BITS) - 1)
            marked = (table[(low >> np.uint64(5)).astype(np.int64)] >> (low & np.uint64(31)).astype(np.uint32)) & 1
            words = np.where(marked > 0, ids, 0)[which]
            # Word k of each suffix, 0 from the first rare word or end of piece on.
            columns = [words]
            for k in range(1, LONGEST):
                ahead = np.append(words[k:], np.zeros(min(k, len(words)), np.uint64))
                there = np.append(piece[k:], np.full(min(k, len(words)), -1, piece.dtype)) == piece
                columns.append(np.where(there & (columns[-1] > 0), ahead, 0))
            live = columns[1] > 0
            columns = [c[live] for c in columns]
            if not len(columns[0]):
                continue
            route, onward = _mix(columns[0]), _among(columns[0], split)
            whole = route
            for column in columns[1:]:
                whole = _mix(whole + column)
                route = np.where(onward, whole, route)
                onward &= _among(column, split)
            shard = (route >> np.uint64(8)) % np.uint64(shards)
            # Equal suffixes of one shard side by side, those with equal first words near.
            one, two = (_mix(column) >> np.uint64(50) for column in columns[:2])
            order = np.argsort((shard << np.uint64(44)) | (one << np.uint64(30)) | (two << np.uint64(16)) | (whole >> np.uint64(48)))
            shard, columns = shard[order], [c[order] for c in columns]
            new = np.append(True, np.any([c[1:] != c[:-1] for c in columns], axis=0))
            first = np.flatnonzero(new)
            n = np.diff(np.append(first, len(new))).astype(np.uint32)
            shard, columns = shard[first], [c[first] for c in columns]
            cuts = np.concatenate(([0], np.flatnonzero(np.diff(shard)) + 1, [len(shard)]))
            rows = [(int(shard[a]), *_packed([c[a:b] for c in columns], common), n[a:b].tobytes()) for a, b in zip(cuts[:-1], cuts[1:])]
            kinds = pa.int32(), pa.binary(), pa.binary(), pa.binary()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["shard", "codes", "others", "n"])

    return docs.mapInArrow(of_batches, "shard int, codes binary, others binary, n binary")


def repeated_prefixes(words: np.ndarray, n: np.ndarray, least: int, split: np.ndarray) -> list[tuple[int, int, int]]:
    """(pointer, length, count) for every sequence of two and more words that the
    suffixes ``words`` (a column per suffix, 0 after its end), each there ``n`` times,
    begin with ``least`` times or more.  ``pointer`` is a suffix that begins with it.

    A three-way quicksort of pointers, one word deeper with each equal partition.
    Sequences of ``split`` words only are given at any count."""
    routed = _among(words, split)
    found, todo = [], [(np.arange(words.shape[1]), 0, True)]
    while todo:
        at, depth, partial = todo.pop()
        if n[at].sum() < least:
            # Only words that other shards count too can still matter here.
            at = at[routed[depth, at]] if partial else at[:0]
        if not len(at):
            continue
        keys = words[depth, at]
        pivot = np.sort(keys[[0, len(keys) // 2, -1]])[1]
        same = at[keys == pivot]
        todo += [(at[keys < pivot], depth, partial), (at[keys > pivot], depth, partial)]
        if pivot:
            count, open_end = int(n[same].sum()), partial and bool(routed[depth, same[0]])
            if depth and (count >= least or open_end):
                found.append((int(same[0]), depth + 1, count))
            if depth + 1 < LONGEST and (count >= least or open_end):
                todo.append((same, depth + 1, open_end))
    return found


def phrase_counts(docs: DataFrame, words: DataFrame, total: int, least: int) -> DataFrame:
    """(ids, n): phrases of two to ``LONGEST`` words with ``least`` occurrences or
    more in ``docs`` (lang, text), as arrays of word ids.  ``words`` holds the ids and
    counts of the words that are as frequent."""
    many = max(SHARD_SUFFIXES // 4, total // MOST_SPLIT_WORDS)
    split = np.sort(np.array([r["id"] for r in words.where(F.col("n") > many).select("id").collect()], np.int64).view(np.uint64))
    shards = max(1, -(-total // SHARD_SUFFIXES))
    frequent = words.orderBy(F.desc("n"), "id").limit(MOST_CODES).select("id").toPandas()["id"]
    common = np.sort(frequent.to_numpy(np.int64).view(np.uint64))

    def of_shard(table: pa.Table) -> pa.Table:
        suffixes = np.concatenate([_unpacked(codes.as_buffer(), others.as_buffer(), common)
                                   for codes, others in zip(table["codes"], table["others"])], axis=1)
        n = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table["n"]]).astype(np.int64)
        found = repeated_prefixes(suffixes, n, least, split)
        ids = [suffixes[:length, at].view(np.int64) for at, length, _ in found]
        return pa.table({"ids": pa.array(ids, pa.list_(pa.int64())), "n": pa.array([f[2] for f in found], pa.int64())})

    parts = _suffixes(docs, _bit_table(words), common, split, shards).groupBy("shard").applyInArrow(of_shard, "ids array<long>, n long")
    return parts.groupBy("ids").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, text_column: str = "text",
                 lang_column: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to five words per language whose parts attract each
    other most: lang, ``rank`` from 1, ``phrase``, ``a`` (its occurrences, ``least`` at
    least), ``l`` and ``r`` (those of its two parts), ``n`` (words of the language) and
    ``score`` = floor(1000 a n / (l r)).

    A phrase is cut where the score is lowest, first such place.  Phrases that occur
    only within one longer phrase are left out.  Punctuation marks and line ends
    separate phrases, A-Z is lower-cased.  A null language counts as ``und``, a null
    text as empty; without phrases the result is empty.  Ties go by ``a``, then by the
    phrase in byte order."""
    rows = docs.select(F.coalesce(lang_column, F.lit("und")).alias("lang"), F.coalesce(text_column, F.lit("")).alias("text"))
    counts = checkpointed(word_counts(rows))
    totals = checkpointed(counts.groupBy("lang").agg(F.sum("n").alias("total")))
    words = checkpointed(counts.where(F.col("n") >= least))
    total = totals.agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]
    phrases = checkpointed(phrase_counts(rows, words, total, least))

    length = F.size("ids")
    parts = phrases.select("ids", "n").union(words.select(F.array("id"), "n"))
    within = phrases.where(length > 2).select(F.explode(F.array(
        F.expr("slice(ids, 1, size(ids) - 1)"), F.expr("slice(ids, 2, size(ids) - 1)"))).alias("ids"), "n")
    kept = phrases.join(within, ["ids", "n"], "left_anti")
    cut = kept.select("ids", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), length - 1)).alias("k"))
    cut = cut.withColumns({"left": F.expr("slice(ids, 1, k)"), "right": F.expr("slice(ids, k + 1, size(ids) - k)"),
                           "id": F.expr("ids[0]")})
    cut = cut.join(parts.select(F.col("ids").alias("left"), F.col("n").alias("l")), "left").join(
        parts.select(F.col("ids").alias("right"), F.col("n").alias("r")), "right").join(
        words.select("id", "lang"), "id").join(F.broadcast(totals), "lang")
    # Products of three counts pass 64 bits.
    score = F.expr("(cast(a as decimal(19,0)) * cast(total as decimal(19,0)) * 1000) div "
                   "(cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    best = cut.groupBy("lang", "ids", "a", F.col("total").alias("n")).agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    named = best.select("ids", F.posexplode("ids").alias("place", "id")).join(words.select("id", "word"), "id").groupBy("ids").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return best.join(named, "ids").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn(
        "rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
