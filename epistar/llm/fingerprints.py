"""Fingerprints of documents by one-permutation MinHash, as plain column expressions.

Each five-word shingle is hashed once. The hash's top bits name one of ``BINS`` bins,
and each bin keeps its smallest hash. An empty bin borrows from a full one chosen by
a hash of the empty bin's own number, the same for every document. A borrowed hash is
hashed anew with that number, so bins that borrow from one another don't agree or differ
all at once, however few shingles a text has. Of each bin only the low four bits are kept, packed as one hexadecimal digit; ``likeness`` corrects for
the sixteenth of unequal bins whose digits agree by chance.

Rows: null and text without words have an empty fingerprint, which is like itself
and unlike any other; texts of fewer than five words are one shingle; equal texts have
equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from epistar.llm.columns import let

WORDS = 5
BIN_BITS = 8
BINS = 1 << BIN_BITS
#: Full bins looked for at random places before all full bins are compared.
PROBES = 8
_LOW = 64 - BIN_BITS
_EMPTY = (1 << _LOW) - 1


def _shingles(words: Column) -> Column:
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return let(hashes, lambda h: F.transform(
        F.slice(h, 1, F.greatest(F.size(h) - (WORDS - 1), F.lit(1))),
        lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, WORDS)))))


def _smallest_by_bin(shingles: Column) -> Column:
    """The smallest hash of each bin in bin order; an empty bin holds its largest possible value."""
    ends = F.transform(F.sequence(F.lit(-BINS // 2), F.lit(BINS // 2 - 1)),
                       lambda b: F.shiftleft(b.cast("long"), _LOW) + F.lit(_EMPTY))
    return let(F.sort_array(F.concat(shingles, ends)), lambda all_: F.filter(
        all_, lambda x, i: (i == 0) | (F.shiftright(x, _LOW) != F.shiftright(F.get(all_, i - 1), _LOW))))


def _fill(bins: Column) -> Column:
    """Let every empty bin borrow from a full one."""
    value = lambda x: F.when(x.bitwiseAND(F.lit(_EMPTY)) != _EMPTY, x)
    probe = lambda b, i, k: value(F.get(b, F.pmod(F.xxhash64(i, F.lit(k)), F.lit(BINS)).cast("int")))
    any_full = lambda full, i: F.array_min(F.transform(full, lambda x: F.struct(F.xxhash64(x, i), x.alias("x"))))["x"]
    return let(F.struct(bins.alias("all"), F.filter(bins, lambda x: value(x).isNotNull()).alias("full")),
               lambda b: F.transform(b["all"], lambda x, i: F.coalesce(value(x), F.xxhash64(F.coalesce(
                   *(probe(b["all"], i, k) for k in range(PROBES)), any_full(b["full"], i)), i))))


def fingerprint(text: Column) -> Column:
    """The packed fingerprint of a text: ``BINS`` hexadecimal digits, or none without words."""
    trimmed = F.btrim(F.lower(text), F.lit(" \t\n\x0b\f\r"))
    digit = lambda x: F.substring(F.lit("0123456789abcdef"), (x.bitwiseAND(F.lit(15)) + 1).cast("int"), F.lit(1))
    packed = F.array_join(F.transform(_fill(_smallest_by_bin(_shingles(F.split(trimmed, r"[ \t-\r]+")))), digit), "")
    return F.when(F.coalesce(trimmed, F.lit("")) == "", "").otherwise(packed)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprints' texts, from 0 to 1."""
    same = F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS)),
                           lambda i: F.substring(a, i, F.lit(1)) == F.substring(b, i, F.lit(1)))) / BINS
    return (F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0)
            .otherwise(F.greatest(F.lit(0.0), (same - 1 / 16) / (1 - 1 / 16))))
