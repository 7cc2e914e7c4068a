"""Repeated strings in a set of texts by an enhanced suffix array.

Sorting the suffixes of all texts puts equal beginnings side by side, and the
lengths of the common prefixes of neighbours span a tree of intervals: each
interval is a string with all its occurrences.  A stack finds the intervals in
one scan.  Those whose occurrences all follow the same byte are parts of a
longer repeat and are passed over, so what remains are the maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from taxitrace.llm.text import mix

# A byte that UTF-8 never has; it ends every text.
END = b"\xff"
# What stands before a text's first byte: unlike every byte, and unlike itself.
NO_BYTE = 256


def byte_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """64-bit hash of every ``length`` (8 or more) consecutive bytes."""
    count = len(data) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(count, np.uint64)
    data = np.ascontiguousarray(data)
    for at in dict.fromkeys([*range(0, length - 7, 8), length - 8]):
        eight = np.ndarray((count,), "<u8", data, offset=at, strides=(1,))
        out = (out ^ eight) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return mix(out)


def maximal_repeats(common: np.ndarray, before: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Length, first and last place in the suffix array of each maximal repeat of ``least`` bytes or more.

    ``common[i]`` is the length of the prefix that suffixes i and i + 1 share,
    ``before[i]`` the byte before suffix i.  Longer repeats come before the
    shorter ones that they lie in.
    """
    stack: list[tuple[int, int, int]] = []  # length, first place, the byte before all occurrences or NO_BYTE
    for i, (left, shared) in enumerate(zip(before.tolist(), [*common.tolist(), 0])):
        first = i
        while stack and stack[-1][0] > shared:
            length, first, other = stack.pop()
            left = left if left == other else NO_BYTE
            if left == NO_BYTE:
                yield length, first, i
        if shared >= least:
            if stack and stack[-1][0] == shared:
                _, first, other = stack.pop()
                left = left if left == other else NO_BYTE
            stack.append((shared, first, left))


def _candidates(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, owner: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose next ``least`` bytes stand in two texts of different owners, after different bytes; and the text of each.

    No other place begins a maximal repeat that matters, so only these suffixes need sorting.
    """
    counts = np.maximum(sizes - least + 1, 0)
    text = np.repeat(np.arange(len(sizes)), counts)
    at = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[text]
    key = byte_hashes(data, least)[at]
    order = np.argsort(key)
    key, at, text = key[order], at[order], text[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    if not len(first):
        return at, text
    before = np.where(at == starts[text], NO_BYTE, data[at - 1].astype(np.int16))
    low, high = np.minimum.reduceat(before, first), np.maximum.reduceat(before, first)
    owners = owner[text]
    wanted = (np.minimum.reduceat(owners, first) < np.maximum.reduceat(owners, first)) & ((low < high) | (high == NO_BYTE))
    keep = np.repeat(wanted, np.diff(np.append(first, len(key))))
    return at[keep], text[keep]


def repeats_of_earlier(texts: list[bytes], owner: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which parts of the texts, each of a few hundred bytes at most, also stand in a text of a smaller owner.

    Returns text, start and length of spans of ``least`` bytes or more, which may
    overlap.  Together they cover every such string of ``least`` bytes.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(sizes + 1) - sizes - 1
    width = -(-int(sizes.max(initial=0) + 1) // 8) * 8
    data = np.frombuffer(END.join(texts) + END * (width + 1), np.uint8)
    at, text = _candidates(data, starts, sizes, owner, least)
    if not len(at):
        return text, at, at
    suffixes = np.lib.stride_tricks.sliding_window_view(data, width)[at]
    order = np.lexsort(suffixes.view(">u8").T[::-1])
    suffixes, at, text = suffixes[order], at[order], text[order]
    differ = suffixes[1:] != suffixes[:-1]
    # Equal suffixes of two texts share their end as well, and what follows it says nothing.
    left = (starts + sizes)[text] - at
    common = np.minimum(np.where(differ.any(1), differ.argmax(1), width), left[1:])
    before = np.where(at == starts[text], NO_BYTE, data[at - 1].astype(np.int16))
    groups = np.array(list(maximal_repeats(common, before, least)), np.int64).reshape(-1, 3)
    length, first, last = groups.T
    if not len(groups):
        return text[:0], at[:0], at[:0]
    # All occurrences of all groups; repeats lie in each other at most ``width`` deep.
    members = last - first + 1
    place = np.arange(members.sum()) - np.repeat(np.cumsum(members) - members, members) + np.repeat(first, members)
    owners = owner[text][place]
    smallest = np.minimum.reduceat(owners, np.cumsum(members) - members)
    reach = np.zeros(len(at), np.int64)
    later = owners > np.repeat(smallest, members)
    np.maximum.at(reach, place[later], np.repeat(length, members)[later])
    found = reach > 0
    return text[found], (at - starts[text])[found], reach[found]
