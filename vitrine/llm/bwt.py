"""Burrows-Wheeler transforms of string collections, merged by refining their interleave.

Strings are bytes below 255 (UTF-8 never uses more) and end with a terminator
that sorts first.  A collection's transform lists, for every suffix in sorted
order, the byte in front of it.  To merge several, only the interleave is
needed: which collection the next suffix comes from.  Each round sorts the
interleave stably by those bytes and so makes it right for one more character;
suffixes are not sorted again.  The same rounds tell which neighbours
still agree, so after ``length`` rounds every block of agreeing rows is one
repeated string of that length.
"""

from __future__ import annotations

import numpy as np

# Bytes that transforms are first sorted by.
LEAD = 8


def words_at(codes: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one big-endian number; zeros follow the end."""
    padded = np.concatenate([codes, np.zeros(16, "uint8")]).tobytes()
    out = np.empty(len(codes) + 8, "uint64")
    for shift in range(8):
        part = np.frombuffer(padded, ">u8", len(codes) // 8 + 1, shift)
        out[shift::8][:len(part)] = part[:len(out[shift::8])]
    return out[:len(codes)]


def suffix_order(codes: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all suffixes in sorted order, and their leading bytes; ``left`` has the bytes until each suffix's terminator.

    Ranks by eight characters are doubled until they cover the longest
    string.  Suffixes that are equal to their ends keep their order.
    """
    used = np.minimum(left, LEAD).astype("uint64")
    mask = np.where(used > 0, ~np.uint64(0) << ((np.uint64(8) - np.maximum(used, 1)) * np.uint64(8)), np.uint64(0))
    key, width, longest = words_at(codes) & mask, LEAD, int(left.max(initial=0))
    lead = key
    while True:
        order = np.argsort(key, kind="stable" if width >= longest else None)
        ranked = key[order]
        rank = np.empty(len(key), "int64")
        rank[order] = np.concatenate([[1], 1 + np.cumsum(ranked[1:] != ranked[:-1])]) if len(key) else 0
        if width >= longest or rank.max(initial=0) == len(key):
            return order, lead[order]
        behind = np.zeros(len(key), "int64")
        inside = np.flatnonzero(left > width)
        behind[inside] = rank[inside + width]
        key, width = rank << 32 | behind, width * 2


class Transform:
    """Transform of one collection: ``front`` bytes and the ``position`` of each row's suffix."""

    def __init__(self, strings: list[bytes], offset: int = 0):
        sizes = np.array([len(s) + 1 for s in strings], "int64")
        ends = sizes.cumsum()
        codes = np.frombuffer(b"\xff".join(strings) + b"\xff", "uint8") + np.uint8(1)  # the joint becomes 0
        left = np.repeat(ends - 1, sizes) - np.arange(len(codes))
        order, self.lead = suffix_order(codes, left)
        before = np.concatenate([[0], codes[:-1]]).astype("uint8")
        self.strings, self.front, self.position, self.left = len(strings), before[order], order + offset, left[order]


def repeated_blocks(parts: list[Transform], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge transforms; return each row's suffix position, bytes left and block of equal ``length``-byte prefixes.

    The leading bytes that the transforms were first sorted by give the
    interleave to start from.
    """
    ends = np.repeat(np.arange(len(parts)), [p.strings for p in parts])
    source = np.repeat(np.arange(len(parts), dtype="uint16"), [len(p.front) for p in parts])
    lead = np.concatenate([p.lead for p in parts])
    order = np.argsort(lead, kind="stable")
    source, lead = source[order], lead[order]
    block = np.zeros(len(source), "int32")
    np.cumsum(lead[1:] != lead[:-1], out=block[1:])
    rows = [np.flatnonzero(source == k) for k in range(len(parts))]
    front = np.empty(len(source), "uint8")
    for _ in range(length - LEAD):
        for at, part in zip(rows, parts, strict=True):
            front[at] = part.front
        order = np.argsort(front, kind="stable")
        first, behind, source = front[order], block[order], source[order]
        # Terminators sort by collection, whatever stands behind them.
        source[:len(ends)], behind[:len(ends)] = ends, 0
        np.cumsum((first[1:] != first[:-1]) | (behind[1:] != behind[:-1]), out=block[1:])
        rows = [np.flatnonzero(source == k) for k in range(len(parts))]
    position, left = np.empty(len(source), "int64"), np.empty(len(source), "int64")
    for at, part in zip(rows, parts, strict=True):
        position[at], left[at] = part.position, part.left
    return position, left, block
