"""Search for secrets in texts: keyword prefilter, anchored patterns near hits, checksum validation."""

from __future__ import annotations

import binascii
import re
from collections.abc import Callable, Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

_BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def has_crc32_tail(match: re.Match) -> bool:
    """Whether the last six characters are the CRC-32 of the random part in base 62, the checksum that
    code-hosting and package-registry tokens carry."""
    body, tail = match[1][:-6], match[1][-6:]
    number = 0
    for c in tail:
        number = number * 62 + _BASE62.index(c)
    return number == binascii.crc32(body)


# Kind, keywords that start a match (lower case), pattern from there on, and what a match must fulfil.
# All patterns are ASCII and run on UTF-8 bytes.
KINDS: list[tuple[str, list[str], re.Pattern, Callable[[re.Match], bool]]] = [
    ("assign", ["password", "passwd", "secret", "token", "apikey", "api_key"],
     re.compile(rb"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
     lambda m: len(m[2]) >= 8),
    ("access", ["akia"], re.compile(rb"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    ("hex", [], re.compile(rb"[0-9a-f]+"), lambda m: len(m[0]) >= 32),
    ("hosting", ["ghp_", "gho_", "ghu_", "ghs_", "ghr_"], re.compile(rb"gh[pousr]_([0-9A-Za-z]{36})(?![0-9A-Za-z])"),
     has_crc32_tail),
    ("registry", ["npm_"], re.compile(rb"npm_([0-9A-Za-z]{36})(?![0-9A-Za-z])"), has_crc32_tail),
]
_HEX_MARKS = bytes(0x78 if chr(b) in "0123456789abcdef" else 0x20 for b in range(256))
_LONG_HEX = b"x" * 32


@cache
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, (_, words, _, _) in enumerate(KINDS):
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: bytes) -> list[tuple[int, int, str]]:
    """(start, kind's place in KINDS, end) of all secrets in a UTF-8 text, in code points, by start.

    Matches of one kind are leftmost and don't overlap, as if its pattern searched the whole text: a
    match that fails its condition is dropped, but what it covers is not searched again."""
    found, searched = [], [0] * len(KINDS)
    # The text as Latin-1 has a character for each byte, so hits are byte positions.
    for last, (kind, length) in _keywords().iter(text.lower().decode("latin-1")):
        start = last - length + 1
        if start >= searched[kind] and (match := KINDS[kind][2].match(text, start)):
            searched[kind] = match.end()
            if KINDS[kind][3](match):
                found.append((start, kind, match.end()))
    marks, end = text.translate(_HEX_MARKS), 0
    while (start := marks.find(_LONG_HEX, end)) >= 0:
        end = marks.find(b" ", start)
        end = len(marks) if end < 0 else end
        found.append((start, 2, end))
    at = {0: 0}  # code points before each byte position that matters
    last = 0
    for byte in sorted({x for start, _, end in found for x in (start, end)}):
        at[byte] = at[last] + len(text[last:byte].decode("utf-8"))
        last = byte
    return sorted((at[start], kind, at[end]) for start, kind, end in found)


def scan_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The secrets of each whole text: ``doc_id`` and ``secrets``, an array of (kind, start, end) in
    code points, end exclusive, ordered by start and then by kind as listed in KINDS.

    One row for each row of ``docs``. A NULL or empty text has no secrets. Other columns are not read."""
    id_type = docs.schema[doc_id].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            texts = pc.cast(batch.column(1), pa.large_binary())
            rows = [[(KINDS[k][0], start, end) for start, k, end in find_secrets(t.as_py() or b"")] for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(item))], ["doc_id", "secrets"])

    return docs.select(doc_id, text).mapInArrow(
        scan, f"doc_id {id_type}, secrets array<struct<kind: string, start: long, end: long>>")
