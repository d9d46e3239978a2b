"""Suffix order of a repetitive text by prefix-free parsing.

A hash rolls over the text, and where it meets a condition (a trigger) a phrase ends and the next one
begins. Triggers depend on their own bytes alone, so repeated text is cut alike wherever it stands, and the
text becomes a short sequence of phrases out of a dictionary. Two suffix arrays give its order: one of the
dictionary, where each distinct phrase is sorted once, and one of the sequence, the parse. A suffix of the
text starts with the rest of a phrase; phrases that share this rest are in the order of what follows in the
parse. No rest of a phrase is the beginning of another, as each ends with its only trigger.
"""

from __future__ import annotations

import numpy as np

#: Bytes of a trigger.
TRIGGER = 8
#: One of so many positions is a trigger; a power of two.
SPACING = 16

_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_at(text: bytes, kind: str = "<u8") -> np.ndarray:
    """The eight bytes at each position of a text, as a number."""
    return np.ndarray((max(0, len(text) - 7),), kind, text, 0, (1,))


class Ranks:
    """Places ranked by the strings that start there, known by more and more of their symbols.

    A rank is one more than the number of places with a smaller string, and zero stands for the end of a
    string. Only places that share their rank are sorted again.
    """

    def __init__(self, symbols: np.ndarray, left: np.ndarray):
        self.left, self.ranks = left, np.ones(len(symbols), np.uint64)
        self.tied = np.arange(len(symbols))
        self._sort(symbols, np.zeros(len(symbols), np.uint64))

    def _sort(self, keys: np.ndarray, groups: np.ndarray) -> None:
        """Rank the tied places by ``keys``, within the ``groups`` that these already fall into."""
        order = np.argsort(keys)
        keys, groups, places = keys[order], groups[order], np.arange(len(order))
        new, other = np.ones(len(order), bool), np.ones(len(order), bool)
        new[1:], other[1:] = keys[1:] != keys[:-1], groups[1:] != groups[:-1]
        smaller = np.maximum.accumulate(places * new) - np.maximum.accumulate(places * other)
        self.ranks[self.tied[order]] += smaller.astype(np.uint64)
        self.tied = self.tied[order[~new | ~np.append(new[1:], True)]]

    def double(self, known: int) -> None:
        """Tell tied places apart by the rank of the string that starts ``known`` symbols later."""
        after = np.where(self.left[self.tied] > known,
                         self.ranks[np.minimum(self.tied + known, len(self.ranks) - 1)], np.uint64(0))
        groups = self.ranks[self.tied]
        self._sort(groups << np.uint64(32) | after, groups)


def cut_phrases(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and string of each phrase. ``starts`` and ``ends`` delimit the strings of the text."""
    mixed = words_at(text) * _MIX
    found = np.flatnonzero((mixed >> np.uint64(40)) % np.uint64(SPACING) == 0)
    found = found[found + TRIGGER <= ends[np.searchsorted(starts, found, "right") - 1]]
    first = np.union1d(starts, found)
    owner = np.searchsorted(starts, first, "right") - 1
    end = ends[owner]
    inside = np.flatnonzero(owner[1:] == owner[:-1])
    end[inside] = first[inside + 1] + TRIGGER
    return first, end, owner


def dictionary_order(phrases: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each phrase starts in the dictionary, and the rank of each suffix by its first ``depth`` bytes."""
    lengths = np.fromiter(map(len, phrases), np.int64, len(phrases))
    starts = np.cumsum(lengths) - lengths
    left = np.repeat(starts + lengths, lengths) - np.arange(lengths.sum())
    # Seven bytes and how many of them there are make the first key.
    known = np.minimum(left, 7)
    keys = words_at(b"".join(phrases) + bytes(7), ">u8").astype(np.uint64)
    unused = (8 * (8 - known)).astype(np.uint64)
    suffixes, covered = Ranks(keys >> unused << unused | known.astype(np.uint64), left), 7
    while covered < depth and len(suffixes.tied):
        suffixes.double(covered)
        covered *= 2
    return starts, suffixes.ranks


def parse_order(symbols: np.ndarray, first: np.ndarray, owner: np.ndarray, depth: int) -> np.ndarray:
    """The rank of each suffix of the parse by the phrases that start in its first ``depth`` bytes."""
    last = np.searchsorted(owner, owner, "right")
    suffixes, covered = Ranks(symbols, last - np.arange(len(symbols))), 1
    while len(suffixes.tied):
        after = suffixes.tied + covered
        open_ends = after < last[suffixes.tied]
        if (first[after[open_ends]] - first[suffixes.tied[open_ends]] >= depth).all():
            break
        suffixes.double(covered)
        covered *= 2
    return suffixes.ranks


def later_repeats(strings: list[bytes], length: int) -> np.ndarray:
    """Places in the joined strings where ``length`` bytes start that also start at an earlier place.

    No such sequence crosses from one string into the next.
    """
    text = b"".join(strings) + bytes(8)
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    ends = np.cumsum(sizes)
    starts, ends = (ends - sizes)[sizes > 0], ends[sizes > 0]
    if not len(starts):
        return starts
    first, end, owner = cut_phrases(text[:-8], starts, ends)
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(text[a:b], len(numbers)) for a, b in zip(first.tolist(), end.tolist())),
                      np.int64, len(first))
    begins, ranks = dictionary_order(list(numbers), length)
    parse = parse_order(ranks[begins[ids]], first, owner, length)
    following = np.zeros(len(parse), np.uint64)
    following[:-1] = np.where(owner[1:] == owner[:-1], parse[1:], 0)
    # Each place in the order of the rest of its phrase, then of the parse.
    sizes = np.diff(np.append(first, ends[-1]))
    phrase = np.repeat(np.arange(len(first)), sizes)
    place = np.arange(ends[-1])
    whole = place + length <= ends[owner[phrase]]
    place, phrase = place[whole], phrase[whole]
    if not len(place):
        return place
    keys = ranks[begins[ids[phrase]] + place - first[phrase]] << np.uint64(32) | following[phrase]
    order = place[np.argsort(keys)]
    # Sequences that start alike are neighbours now; whether they do is read from the text.
    near, words = np.arange(1, len(order)), words_at(text)
    for at in [*range(0, length - 7, 8), length - 8]:
        near = near[words[order[near] + at] == words[order[near - 1] + at]]
    new = np.ones(len(order), bool)
    new[near] = False
    groups = np.flatnonzero(new)
    earliest = np.repeat(np.minimum.reduceat(order, groups), np.diff(np.append(groups, len(order))))
    return np.sort(order[order > earliest])
