"""Byte-level BPE: texts to token ids and back.

A text is cut into words with the white space before them, where a piece of
the split pattern always begins. Each distinct word is encoded once per
worker. Its pieces start as arrays of single bytes; the ranked merges are then
folded over all new pieces together: in every step each piece joins its
adjacent pair of the lowest rank, leftmost first, until no pair has a rank.
Decoding joins the bytes of the ids.

Ids are kept as packed little-endian 32-bit integers in one binary value. A
null text counts as empty and gives no ids; special tokens do not exist here,
so their strings are ordinary text.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import functions as F, types as T

from ludex.llm.text import values_of_words

#: How a text is split before merging.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
           r"|\s+(?!\S)|\s+")

#: Encoded words a worker remembers.
REMEMBERED_WORDS = 400_000

#: Longer pieces are merged one by one from a heap, which stays near linear.
_LONG = 256
_NONE = np.int64(1 << 40)


class Ranks:
    """A rank file: token bytes by id, and the id that joins each pair of ids."""

    def __init__(self, rank_file: bytes):
        self.ids = {base64.b64decode(token): int(rank) for token, rank in
                    map(bytes.split, rank_file.splitlines())}
        self.bytes_of = {i: token for token, i in self.ids.items()}
        pairs = sorted((left << 32 | right, joined) for token, joined in self.ids.items()
                       for cut in range(1, len(token))
                       if (left := self.ids.get(token[:cut])) is not None
                       and (right := self.ids.get(token[cut:])) is not None)
        self._keys, self._joined = (np.array(x, np.int64) for x in zip(*pairs))
        self._single = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id of each joined pair, or ``_NONE``; ids are ranks."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._joined[at], _NONE)

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and how many each piece has."""
        given = {i: ids for i, piece in enumerate(pieces) if (ids := self._at_once(piece))}
        merged = [piece if i not in given else b"" for i, piece in enumerate(pieces)]
        owner = np.repeat(np.arange(len(pieces)), np.fromiter(map(len, merged), np.int64, len(merged)))
        owner, ids = self._merge(owner, self._single[np.frombuffer(b"".join(merged), np.uint8)])
        owner = np.concatenate([owner, np.repeat(
            np.fromiter(given, np.int64, len(given)),
            np.fromiter(map(len, given.values()), np.int64, len(given)))])
        ids = np.concatenate([ids, np.array([i for x in given.values() for i in x], np.int64)])
        order = np.argsort(owner, kind="stable")
        return ids[order], np.bincount(owner, minlength=len(pieces))

    def _at_once(self, piece: bytes) -> list[int] | None:
        if piece in self.ids:
            return [self.ids[piece]]
        return self._merge_long(piece) if len(piece) > _LONG else None

    def _merge(self, owner: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fold the merges over the pieces; ``owner`` says whose each id is."""
        done = []
        joined = np.full(len(ids), _NONE)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        joined[inner] = self.join(ids[inner], ids[inner + 1])
        while len(ids):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(starts, append=len(ids))
            lowest = np.minimum.reduceat(joined, starts)
            going = np.repeat(lowest < _NONE, sizes)
            if not going.all():
                done.append((owner[~going], ids[~going]))
                owner, ids, joined = owner[going], ids[going], joined[going]
                sizes, lowest = sizes[lowest < _NONE], lowest[lowest < _NONE]
                if not len(ids):
                    break
            at = np.flatnonzero(joined == np.repeat(lowest, sizes))
            at = at[np.diff(owner[at], prepend=-1) != 0]
            ids[at] = joined[at]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            owner, ids, joined = owner[keep], ids[keep], joined[keep]
            # Only the pairs on either side of a merged id are new.
            fresh = np.concatenate([at, at - 1])
            joined[at] = _NONE
            fresh = fresh[(fresh >= 0) & (fresh < len(ids) - 1)]
            fresh = fresh[owner[fresh] == owner[fresh + 1]]
            joined[fresh] = self.join(ids[fresh], ids[fresh + 1])
        owners, found = zip(*done) if done else ([owner], [ids])
        return np.concatenate(owners), np.concatenate(found)

    def _merge_long(self, piece: bytes) -> list[int]:
        n, ranks = len(piece), self.ids
        end, before = list(range(1, n + 1)), list(range(-1, n))
        heap = [(r, i, i + 2) for i in range(n - 1)
                if (r := ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, start, stop = heapq.heappop(heap)
            middle = end[start]
            # A pair is stale once either of its parts has been merged.
            if middle in (0, stop, n) or end[middle] != stop:
                continue
            end[start], end[middle], before[stop] = stop, 0, start
            for first in (start, before[start]):
                if first >= 0 and end[first] < n:
                    last = end[end[first]]
                    if (rank := ranks.get(piece[first:last])) is not None:
                        heapq.heappush(heap, (rank, first, last))
        ids, at = [], 0
        while at < n:
            ids.append(ranks[piece[at:end[at]]])
            at = end[at]
        return ids


@lru_cache(maxsize=2)
def _loaded(rank_file: bytes) -> tuple[Ranks, dict[str, bytes]]:
    return Ranks(rank_file), {}


def encoder(rank_file: bytes, pattern: str = PATTERN) -> Callable:
    """A column function from text to packed ids, for the ranks in ``rank_file``."""
    @F.pandas_udf(T.BinaryType())
    def encode(texts: pd.Series) -> pd.Series:
        ranks, known = _loaded(rank_file)
        split = regex.compile(pattern).findall

        def learn(words: list[str]) -> Iterable[bytes]:
            pieces = [split(word) for word in words]
            ids, sizes = ranks.encode([p.encode() for of_word in pieces for p in of_word])
            packed = ids.astype("<u4").tobytes()
            last_piece = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
            ends = (4 * np.concatenate([[0], np.cumsum(sizes)])[last_piece]).tolist()
            return [packed[a:b] for a, b in zip([0, *ends], ends)]

        return pd.Series(list(map(b"".join, values_of_words(
            texts, known, learn, REMEMBERED_WORDS))), dtype=object)

    return encode


def decoder(rank_file: bytes) -> Callable:
    """A column function from packed ids to the bytes of the text."""
    @F.pandas_udf(T.BinaryType())
    def decode(packed: pd.Series) -> pd.Series:
        token = _loaded(rank_file)[0].bytes_of.__getitem__
        return pd.Series([None if ids is None else b"".join(
            map(token, np.frombuffer(ids, "<u4").tolist())) for ids in packed], dtype=object)

    return decode
