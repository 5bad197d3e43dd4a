"""Document fingerprints from prefix polynomial hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from meterpulse.llm.common import prepare

PRIME = (1 << 31) - 1
BASES = (911_382_323, 972_663_749)
#: Characters per span, in texts of at least four spans and in shorter ones.
SPAN_CHARS, SHORT_SPAN_CHARS = 12, 3
KEPT_SPANS = 64
_POWERS: list[list[np.ndarray]] = [[np.ones(1, np.uint64)] * 2 for _ in BASES]


def _powers(n: int) -> list[list[np.ndarray]]:
    """Powers of each base and of its inverse, at least ``n`` of them."""
    while len(_POWERS[0][0]) < n:
        for tables, base in zip(_POWERS, BASES):
            for i, x in enumerate((base, pow(base, -1, PRIME))):
                step = np.uint64(pow(x, len(tables[i]), PRIME))
                tables[i] = np.concatenate([tables[i], tables[i] * step % PRIME])
    return _POWERS


class PrefixHashes:
    """Hashes of all prefixes of a text, from which that of any span follows in constant time."""

    def __init__(self, text: str | None):
        codes = np.frombuffer((text or "").encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.n = len(codes)
        self.sums = [np.append(np.uint64(0), np.cumsum(codes * forward[:self.n] % PRIME) % PRIME)
                     for forward, _ in _powers(self.n + 1)]

    def spans(self, starts: np.ndarray | int, length: int) -> np.ndarray:
        """A 62-bit hash of each span, equal for equal spans wherever they lie."""
        high, low = ((sums[starts + length] + PRIME - sums[starts]) % PRIME * inverse[starts] % PRIME
                     for sums, (_, inverse) in zip(self.sums, _powers(self.n + 1)))
        return (high << np.uint64(31)) | low

    def common_extension(self, at: int, other: PrefixHashes, other_at: int) -> int:
        """How far two texts agree from these positions on, by binary search."""
        low, high = 0, min(self.n - at, other.n - other_at)
        while low < high:
            middle = (low + high + 1) // 2
            if self.spans(at, middle) == other.spans(other_at, middle):
                low = middle
            else:
                high = middle - 1
        return low

    def fingerprint(self) -> str:
        """The hash of the whole text, then the least hashes of its spans, in hexadecimal."""
        length = min(SPAN_CHARS if self.n >= 4 * SPAN_CHARS else SHORT_SPAN_CHARS, self.n)
        spans = self.spans(np.arange(self.n - length + 1), length)
        mixed = (spans ^ (spans >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB) >> np.uint64(32)
        if len(mixed) > 4 * KEPT_SPANS:
            # Equal spans may crowd the front, so the cut is made by value.
            limit = np.partition(mixed, 4 * KEPT_SPANS)[4 * KEPT_SPANS]
            few = np.unique(mixed[mixed <= limit])
            mixed = few if len(few) >= KEPT_SPANS else mixed
        kept = np.unique(mixed)[:KEPT_SPANS].astype(">u4")
        return f"{int(self.spans(0, self.n)):016x}{kept.tobytes().hex()}"


def likeness(left: str, right: str) -> float:
    """Estimated share of spans that two texts have in common, from their fingerprints: 0 to 1."""
    if left == right:
        return 1.0
    a, b = ({x[i:i + 8] for i in range(16, len(x), 8)} for x in (left, right))
    least = sorted(a | b)[:KEPT_SPANS]
    both = sum(x in a and x in b for x in least) / len(least)
    return 2 * both / (1 + both)


def compare_versions(docs: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """Fingerprints of a text column and its likeness to other text columns of the row.

    ``others`` maps a column to a name. Adds ``fingerprint``, and per name ``<name>_fingerprint``,
    ``near_<name>`` and ``<name>_agrees``: how many characters agree from the start. The text
    columns are left out of the result, other columns stay. Null texts count as empty.
    """
    prepare(docs.sparkSession)
    kept = [f for f in docs.schema if f.name not in (text, *others)]
    added = [T.StructField("fingerprint", T.StringType())]
    for name in others.values():
        added += [T.StructField(f"{name}_fingerprint", T.StringType()), T.StructField(f"near_{name}", T.DoubleType()),
                  T.StructField(f"{name}_agrees", T.LongType())]
    schema = T.StructType([*kept, *added])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for texts in zip(*(batch.column(c) for c in (text, *others))):
                own, *rest = (PrefixHashes(x.as_py()) for x in texts)
                row = [mark := own.fingerprint()]
                for other in rest:
                    row += [found := other.fingerprint(), likeness(mark, found), own.common_extension(0, other, 0)]
                rows.append(row)
            made = zip(*rows) if rows else [()] * len(added)
            types = {"string": pa.string(), "double": pa.float64(), "bigint": pa.int64()}
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept),
                 *(pa.array(x, types[f.dataType.simpleString()]) for x, f in zip(made, added))], schema.fieldNames())

    return docs.mapInArrow(compare, schema)
