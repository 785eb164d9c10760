"""URL filtering by a cascade of Bloom filters.

A list of rules (host and path prefix) is encoded in a few small bit arrays. The first filter holds
the listed keys; the second holds those keys of the corpus that the first takes for listed by
mistake; the third holds the listed keys that the second takes by mistake, and so on until no
mistake is left. As every key that occurs in the corpus took part, membership is exact for all of
them, and judging a URL needs no join: it reads bits of constants.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.tables import ascii_lower, stored

BITMAP_BITS = 32768  # bits in one bitmap of bitmap_construct_agg


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case;
    empty for NULL and for text without ``://``."""
    return F.coalesce(ascii_lower(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty like the host."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3))


@dataclass(frozen=True)
class BloomFilter:
    bits: bytes
    size: int
    hashes: int
    seed: int

    def positions(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.seed * 64 + i)), F.lit(self.size))
                for i in range(self.hashes)]

    def may_hold(self, key: Column) -> Column:
        bits, found = F.lit(self.bits), F.lit(True)
        for at in self.positions(key):
            byte = F.substr(bits, (F.floor(at / 8) + 1).cast("int"), F.lit(1))
            found = found & (F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), (at % 8).cast("int")) == 1)
        return found


def _bloom_filter(keys: DataFrame, n: int, error: float, seed: int) -> BloomFilter:
    """A filter over the ``n`` rows of ``keys``; it takes about ``error`` of other keys for them.
    What reaches the driver is the bit array, 1.44 * log2(1 / error) bits a key."""
    hashes = max(1, round(-math.log2(error)))
    size = max(1024, math.ceil(n * hashes / math.log(2)))
    empty = BloomFilter(b"", size, hashes, seed)
    bitmaps = {r.page: r.bitmap for r in (
        keys.select(F.explode(F.array(*empty.positions(F.col("key")))).alias("at"))
        .groupBy(F.floor(F.col("at") / BITMAP_BITS).alias("page"))
        .agg(F.bitmap_construct_agg(F.col("at") % BITMAP_BITS).alias("bitmap")).collect())}
    zeros = bytes(BITMAP_BITS // 8)
    pages = range(math.ceil(size / BITMAP_BITS))
    return BloomFilter(b"".join(bytes(bitmaps.get(p, zeros)) for p in pages), size, hashes, seed)


def build_cascade(universe: DataFrame) -> list[BloomFilter]:
    """Filters for a table ``(key, listed)`` with one row for each key that will be asked for.

    The first filter's error is set so that it mistakes about as many keys as are listed; so all
    filters together grow with the list and only with the logarithm of the corpus."""
    counts = {r.listed: r["count"] for r in universe.groupBy("listed").count().collect()}
    if not counts.get(True):
        return []
    cascade: list[BloomFilter] = []
    encoded, other = universe.where("listed"), universe.where("NOT listed")
    n, error = counts[True], min(0.5, counts[True] / max(1, counts.get(False, 0)))
    while n:
        level = _bloom_filter(encoded, n, error, len(cascade))
        cascade.append(level)
        encoded, other = other.where(level.may_hold(F.col("key"))), encoded
        n, error = encoded.count(), 0.5
    return cascade


def in_cascade(cascade: list[BloomFilter], key: Column) -> Column:
    """Whether ``key`` is listed: exact for keys of the universe that the cascade was built on."""
    found = F.lit(len(cascade) % 2 == 1)
    for depth in reversed(range(len(cascade))):
        found = F.when(cascade[depth].may_hold(key), found).otherwise(F.lit(depth % 2 == 1))
    return found


def judge_urls(
    pages: DataFrame,
    rules: Iterable[tuple[str, str, str]],
    url: str = "url",
    otherwise: str = "allow",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages by their URL.

    ``rules`` are (verdict, host, path) with verdict ``allow`` or ``block``. A rule fits its host and
    all subdomains where the URL's path starts with the rule's. The longest fitting rule decides, on a
    tie the one that blocks; ``rule`` is then its host and path. Without one, ``rule`` is NULL and the
    URL, found in neither list, gets ``otherwise``. NULL URLs and text without ``://`` have an empty
    host and path and fit no rule. Repeated rows are judged alike, and no row is dropped. Columns of
    the input named like the four new ones are replaced.
    """
    rules = [(v, ascii_host.lower(), path) for v, ascii_host, path in rules]
    parts = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    # All that a rule of some shape (labels of the host, length of the path) can match in a URL.
    shapes = sorted({(host.count(".") + 1, len(path)) for _, host, path in rules})
    keys = [F.concat(F.substring_index("host", ".", -labels), F.left("path", F.lit(length)))
            for labels, length in shapes]
    if not keys:
        return parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    seen = stored(parts.select(F.explode(F.array(*keys)).alias("key")).distinct(), "url-keys")
    spark, lists = pages.sparkSession, {}
    for verdict in ("allow", "block"):
        listed = spark.createDataFrame([(h + p,) for v, h, p in rules if v == verdict], "key string")
        universe = (seen.withColumn("listed", F.lit(False)).unionByName(listed.withColumn("listed", F.lit(True)))
                    .groupBy("key").agg(F.max("listed").alias("listed")))
        lists[verdict] = build_cascade(universe)
    fits = [F.when(in_cascade(cascade, key), F.struct(F.length(key).alias("length"), F.lit(verdict).alias("verdict"),
                                                      key.alias("rule")))
            for key in keys for verdict, cascade in lists.items() if cascade]
    best = F.array_max(F.array(*fits))
    return (parts.withColumns({"rule": best["rule"], "verdict": F.coalesce(best["verdict"], F.lit(otherwise))}))
