"""Fill-in-the-middle training texts, and the way back.

A text is cut into prefix, middle and suffix at two places drawn from its id.  Models
learn to write the middle last, so the parts are reordered with a sentinel before
each: ``<P>`` prefix, ``<S>`` suffix, ``<M>`` middle (prefix first), or suffix first.

Texts are rearranged in place: the sentinels are put into a byte array at the cuts and
neighbouring blocks change places by three reversals, which needs no second copy of a
long text.  The same rotation with the lengths exchanged restores the text exactly.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentscope.llm.text import blocks

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
BLOCK_CHARS = 8_000_000


def rotate(data: bytearray, start: int, middle: int, stop: int) -> None:
    """Exchanges the neighbouring blocks [start, middle) and [middle, stop)."""
    view = np.frombuffer(data, np.uint8)
    for a, b in ((start, middle), (middle, stop), (start, stop)):
        view[a:b] = view[a:b][::-1]


def unit_ends(text: bytes) -> np.ndarray:
    """Where each unit of ``text`` ends.  A unit is a word with the ASCII white space
    before it; white space after the last word is one more."""
    data = np.frombuffer(text, np.uint8)
    white = (data == 32) | ((data >= 9) & (data <= 13))
    ends = np.flatnonzero(white[1:] & ~white[:-1]) + 1
    return np.append(ends, len(data)) if len(data) else ends


def _length(data: bytes | bytearray) -> int:
    """Code points in UTF-8 ``data``."""
    return int(np.count_nonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))


def rearranged(text: bytes, first: int, second: int, form: str) -> bytes:
    """``text``, cut at the byte positions ``first`` <= ``second``, in the order of
    ``form``."""
    data = bytearray(text)
    data[second:second] = SUFFIX
    data[first:first] = MIDDLE
    data[0:0] = PREFIX
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    rotate(data, 0 if form == SUFFIX_FIRST else middle, suffix, len(data))
    return bytes(data)


def restored(output: bytes, form: str) -> bytes:
    """The text that ``rearranged`` made ``output`` from."""
    if form == PLAIN:
        return output
    data = bytearray(output)
    # The part that follows the suffix in the output came before it in the text.
    start = 0 if form == SUFFIX_FIRST else data.index(SUFFIX)
    after = data.index(PREFIX if form == SUFFIX_FIRST else MIDDLE)
    rotate(data, start, after, len(data))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = data.index(sentinel)
        del data[at:at + len(sentinel)]
    return bytes(data)


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n`` (units of the text), ``form``,
    ``prefix_chars``, ``middle_chars`` and ``output``.

    ``percent`` of the texts are rearranged, ``suffix_first_percent`` of these with the
    suffix first; the SHA-256 of ``seed`` and id decides, so a rerun draws the same.
    Others are ``plain``: their output is the text and the two lengths are null.  So
    are empty texts and those that contain a sentinel.  A null text counts as empty, a
    null id as an empty one."""
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"),
                       F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("name"))
    kind = docs.schema[id_column].dataType.simpleString()

    def of_text(name: str, text: bytes) -> tuple:
        draw = hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()
        cut, other, chance, order = (int(draw[i:i + 8], 16) for i in range(0, 32, 8))
        ends = unit_ends(text)
        n = len(ends)
        if not n or chance % 100 >= percent or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)):
            return n, PLAIN, None, None, text
        first, second = (int(ends[k - 1]) if k else 0 for k in sorted((cut % (n + 1), other % (n + 1))))
        form = SUFFIX_FIRST if order % 100 < suffix_first_percent else PREFIX_FIRST
        return n, form, _length(text[:first]), _length(text[first:second]), rearranged(text, first, second, form)

    def of_batches(batches):
        for block in blocks(batches, BLOCK_CHARS):
            found = [of_text(name.as_py(), text.as_buffer().to_pybytes())
                     for name, text in zip(block.column("name"), block.column("text"))]
            columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()))]
            columns[-1] = columns[-1].cast(pa.string())
            yield pa.RecordBatch.from_arrays([block.column("id"), *columns],
                                             ["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return rows.mapInArrow(of_batches, (
        f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    )).withColumnRenamed("id", id_column)


def restore_texts(rearranged_docs: DataFrame) -> DataFrame:
    """``rearranged_docs`` (``fill_in_middle``'s result) with the column ``restored``:
    each text rebuilt from ``output`` and ``form`` alone."""
    @F.arrow_udf("string")
    def text_of(output: pa.Array, form: pa.Array) -> pa.Array:
        texts = [restored(o.as_buffer().to_pybytes(), f.as_py()) for o, f in zip(output, form)]
        return pa.array(texts, pa.binary()).cast(pa.string())

    return rearranged_docs.withColumn("restored", text_of("output", "form"))
