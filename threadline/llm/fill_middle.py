"""Rewrite documents so that a model learns to fill in their middle.

A text is cut at two line ends into prefix, middle and suffix, which are then put
in another order behind markers. Cuts depend only on a document's key and a seed.
Each text is looked through once: line ends and code points are counted for blocks
of fixed size, and a Fenwick tree over the blocks finds each cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
BLOCK_BYTES = 4096
FIELDS = {"n_units": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long", "output": "string"}


class LineIndex:
    """Lines and code points of a UTF-8 text, summed over its blocks in a Fenwick tree."""

    def __init__(self, text: bytes, block: int = BLOCK_BYTES):
        self._bytes, self._block = np.frombuffer(text, np.uint8), block
        starts = np.arange(0, len(text), block)
        counts = [np.add.reduceat(flags, starts, dtype=np.int64) if len(text) else starts for flags in (self._bytes == 10, self._opens(self._bytes))]
        self.chars = int(counts[1].sum())
        self.lines = int(counts[0].sum()) + (not text.endswith(b"\n") and bool(text))
        self._tree = [(0, 0), *zip(*(c.tolist() for c in counts))]
        for i in range(1, len(self._tree)):
            parent = i + (i & -i)
            if parent < len(self._tree):
                self._tree[parent] = tuple(map(sum, zip(self._tree[parent], self._tree[i])))

    @staticmethod
    def _opens(data: np.ndarray) -> np.ndarray:
        """Where a code point starts."""
        return (data & 0xC0) != 0x80

    def end_of(self, line: int) -> tuple[int, int]:
        """Bytes and code points up to the end of the ``line``-th line, (0, 0) for none."""
        if line >= self.lines:
            return len(self._bytes), self.chars
        if line <= 0:
            return 0, 0
        block, chars, step = 0, 0, 1 << (len(self._tree) - 1).bit_length()
        while step:
            if block + step < len(self._tree) and self._tree[block + step][0] < line:
                block += step
                line -= self._tree[block][0]
                chars += self._tree[block][1]
            step >>= 1
        start = block * self._block
        end = start + int(np.flatnonzero(self._bytes[start : start + self._block] == 10)[line - 1]) + 1
        return end, chars + int(np.count_nonzero(self._opens(self._bytes[start:end])))


def rearranged(text: bytes, draws: list[int], percent: int, suffix_first_percent: int) -> tuple:
    """The values of FIELDS for one text and its four random numbers."""
    index = LineIndex(text)
    if not text or draws[2] % 100 >= percent or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return index.lines, "plain", None, None, text
    (a, before), (b, after) = map(index.end_of, sorted(d % (index.lines + 1) for d in draws[:2]))
    prefix, middle, suffix = PREFIX + text[:a], MIDDLE + text[a:b], SUFFIX + text[b:]
    suffix_first = draws[3] % 100 < suffix_first_percent
    parts = (suffix, prefix, middle) if suffix_first else (prefix, suffix, middle)
    return index.lines, "spm" if suffix_first else "psm", before, after - before, b"".join(parts)


def original(output: bytes, form: str) -> bytes:
    """The text from which an output was made."""
    if form == "plain":
        return output
    rest, middle = output.split(MIDDLE)
    if form == "spm":
        suffix, prefix = rest.removeprefix(SUFFIX).split(PREFIX)
    else:
        prefix, suffix = rest.removeprefix(PREFIX).split(SUFFIX)
    return prefix + middle + suffix


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add each document's training form.

    New columns, replacing any of the same name: ``n_units`` (lines), ``form``,
    ``prefix_chars``, ``middle_chars`` (code points, null if plain) and ``output``.
    Of all texts, ``percent`` are rearranged; of these, ``suffix_first_percent`` have
    the suffix first (``spm``), the others the prefix (``psm``). Empty texts and those
    that contain a marker stay ``plain``. Null counts as an empty text, and as an empty
    key. Equal keys get equal draws, so repeated rows give equal results.
    """

    @F.arrow_udf(", ".join(f"{n} {t}" for n, t in FIELDS.items()))
    def rearrange(texts: pa.Array, digests: pa.Array) -> pa.Array:
        rows = [rearranged(t, [int(d[i : i + 8], 16) for i in range(0, 32, 8)], percent, suffix_first_percent)
                for t, d in zip(texts.cast(pa.binary()).to_pylist(), digests.to_pylist())]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        columns = [pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)]
        return pa.StructArray.from_arrays([*columns[:-1], columns[-1].cast(pa.string())], list(FIELDS))

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    return (docs.withColumn("__form", rearrange(F.coalesce(F.col(text), F.lit("")), digest))
            .select(*[c for c in docs.columns if c not in FIELDS], "__form.*"))


def restored(output: Column, form: Column) -> Column:
    """The text from which ``output`` was made."""

    @F.arrow_udf("string")
    def restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.array(map(original, outputs.cast(pa.binary()).to_pylist(), forms.to_pylist()), pa.binary()).cast(pa.string())

    return restore(output, form)
