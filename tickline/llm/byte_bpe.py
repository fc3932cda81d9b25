"""Byte-level BPE encoding and decoding with a rank queue under bitmaps.

The bytes of the pre-tokens to encode form linked lists. Every neighbouring
pair that some merge joins waits in the bucket of that merge's rank; a
two-level bitmap over the ranks finds the lowest non-empty bucket by its first
set bit. Pre-tokens don't touch each other, so one queue serves all new ones
of a batch and a large bucket is merged as one array operation. A merge changes
only its neighbours, so the work grows with the bytes, also in a pre-token of
a million bytes. Entries that an earlier merge has made stale are skipped.
"""

from __future__ import annotations

import base64
import hashlib
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame

from tickline.llm.rows import map_texts

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: Encoded pre-tokens that a task remembers before it starts afresh, about 200 bytes each.
REMEMBERED = 1 << 17
#: Longer pre-tokens are not remembered.
LONGEST_REMEMBERED = 64
#: Texts whose new pre-tokens share one queue.
TEXTS_AT_ONCE = 512
#: Buckets with fewer entries are merged one entry at a time, which costs less than array operations.
SMALL_BUCKET = 64
#: Parts the pre-tokens of a queue; the byte never occurs in UTF-8.
GAP = b"\xff"


class BytePairCodec:
    """Encodes text to token ids and back, by the ranks of a ``.tiktoken`` file."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.none = max(self.tokens) + 1
        self.single = np.array([self.ranks[bytes([b])] for b in range(255)] + [self.none])
        self.split = regex.compile(pattern).findall
        joined, early = {}, set()
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    joined[left * (self.none + 1) + right] = rank
                    early.update(part for part in (left, right) if part > rank)
        #: Ranks whose tokens can take part in a merge of a lower rank.
        self.early = early
        self.joined = joined
        self.pairs = np.array(sorted(joined))
        self.pair_ranks = np.array([joined[p] for p in self.pairs.tolist()] + [self.none])

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which two tokens merge, or ``none``."""
        pair = left * (self.none + 1) + right
        at = np.searchsorted(self.pairs, pair)
        at[at == len(self.pairs)] = 0
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], self.none)

    def merge(self, pieces: list[bytes]) -> np.ndarray:
        """The token ids of the pre-tokens, each followed by ``none``."""
        ids = self.single[np.frombuffer(GAP.join([b"", *pieces, b""]), np.uint8)]
        n = len(ids)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        rank_at = np.append(self.rank_of(ids[:-1], ids[1:]), self.none)
        gone = np.zeros(n, bool)
        piece = np.cumsum(ids == self.none)
        buckets: dict[int, list[int]] = {}
        words: dict[int, int] = {}
        summary = 0

        def push(rank: int, positions: list[int]) -> None:
            nonlocal summary
            bucket = buckets.get(rank)
            if bucket is None:
                buckets[rank] = positions
                words[rank >> 8] = words.get(rank >> 8, 0) | 1 << (rank & 255)
                summary |= 1 << (rank >> 8)
            else:
                bucket += positions

        def push_all(positions: np.ndarray) -> None:
            """Put positions into the buckets of the ranks they have now."""
            positions = positions[np.argsort(rank_at[positions], kind="stable")]
            ranks = rank_at[positions]
            starts = np.flatnonzero(np.append(True, ranks[1:] != ranks[:-1])) if len(ranks) else ranks
            places, ends = positions.tolist(), [*starts[1:].tolist(), len(ranks)]
            for rank, start, end in zip(ranks[starts].tolist(), starts.tolist(), ends):
                push(rank, places[start:end])

        # The same arrays, for quick access to single places.
        id_of, pair_rank, next_of, last_of, is_gone = map(memoryview, (ids, rank_at, after, before, gone))

        def merge_singly(rank: int, positions: list[int]) -> None:
            """Merge from left to right; where that makes a pair of a lower rank, the rest waits for it."""
            for number, at in enumerate(positions, 1):
                if pair_rank[at] != rank:  # stale
                    continue
                eaten = next_of[at]
                following = next_of[eaten]
                id_of[at], is_gone[eaten], pair_rank[eaten] = rank, True, self.none
                next_of[at], last_of[following] = following, at
                lowest = self.none
                for left, right in (last_of[at], at), (at, following):
                    pair_rank[left] = new = self.joined.get(id_of[left] * (self.none + 1) + id_of[right], self.none)
                    if new < self.none:
                        push(new, [left])
                        lowest = min(lowest, new)
                if lowest < rank and number < len(positions):
                    push(rank, positions[number:])
                    return

        push_all(np.flatnonzero(rank_at < self.none))
        while summary:
            word = (summary & -summary).bit_length() - 1
            bits = words[word]
            rank = word << 8 | (bits & -bits).bit_length() - 1
            words[word] = bits & (bits - 1)
            if not words[word]:
                summary &= summary - 1
            bucket = buckets.pop(rank)
            if len(bucket) < SMALL_BUCKET:
                merge_singly(rank, sorted(bucket))
                continue
            at = np.array(bucket)
            at = at[rank_at[at] == rank]  # the others are stale
            if len(at) > 1:
                at.sort()
                waiting = at = at[np.append(True, at[1:] != at[:-1])]
                order = np.arange(len(at))
                apart = np.append(True, after[at[:-1]] != at[1:])
                # Of pairs that overlap, the first, third and so on merge.
                at = at[(order - np.maximum.accumulate(np.where(apart, order, 0))) % 2 == 0]
                if rank in self.early:
                    # Where a merge makes a pair of a lower rank, the later ones of its pre-token wait for that.
                    following = after[after[at]]
                    left = np.where(np.append(False, following[:-1] == at[1:]), rank, ids[before[at]])
                    merged = np.full(len(at), rank)
                    lower = np.minimum(self.rank_of(left, merged), self.rank_of(merged, ids[following])) < rank
                    earlier = np.cumsum(lower) - lower
                    first = np.searchsorted(piece[at], piece[at])
                    at = at[earlier == earlier[first]]
            else:
                waiting = at[:0]
            if not len(at):
                continue
            eaten = after[at]
            following = after[eaten]
            ids[at], gone[eaten], rank_at[eaten] = rank, True, self.none
            after[at], before[following] = following, at
            left = before[at]
            changed = np.concatenate((left[np.append(True, left[1:] != at[:-1])], at))
            rank_at[changed] = self.rank_of(ids[changed], ids[after[changed]])
            push_all(changed[rank_at[changed] < self.none])
            push_all(waiting[rank_at[waiting] == rank])
        return ids[~gone][1:]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each pre-token, as little-endian unsigned 32-bit integers."""
        raw = [p.encode() for p in pieces]
        whole = [self.ranks.get(r) for r in raw]
        ids = self.merge([r for r, w in zip(raw, whole) if w is None]).astype("<u4")
        ends = iter(np.flatnonzero(ids == self.none).tolist())
        start, packed = 0, []
        for token in whole:
            if token is None:
                end = next(ends)
                packed.append(ids[start:end].tobytes())
                start = end + 1
            else:
                packed.append(token.to_bytes(4, "little"))
        return packed

    def encode_texts(self, texts: list[str], seen: dict[str, bytes]) -> list[bytes]:
        """The packed ids of each text. ``seen`` holds pre-tokens met before, and stays small."""
        split = [self.split(text) for text in texts]
        new = list(set().union(*split) - seen.keys())
        seen.update(zip(new, self.encode_pieces(new)))
        packed = [b"".join(map(seen.__getitem__, pieces)) for pieces in split]
        if len(seen) > REMEMBERED:
            seen.clear()
        else:
            for piece in new:
                if len(piece) > LONGEST_REMEMBERED:
                    del seen[piece]
        return packed

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_texts([text], {})[0], "<u4").tolist()

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(rank_file: bytes) -> BytePairCodec:
    return BytePairCodec(rank_file)


def encode_documents(docs: DataFrame, rank_path: str, key: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """Encode every text and decode its ids again.

    Returns one row per input row: the key, ``n_tokens``, ``ids_sha256`` (of
    the ids as little-endian unsigned 32-bit integers) and ``decoded_sha256``
    (of the decoded bytes); ``with_ids`` adds the ids themselves. A null or
    empty text has no tokens. Rows are independent of each other: repeated
    keys and copies give repeated rows. The rank file has a fixed size and
    is read once, on the driver.
    """
    with open(rank_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def build():
        bpe = codec(ranks.value)
        seen: dict[str, bytes] = {}  # ends with the task, as idle workers would keep it

        def compute(texts: list[str]) -> list[tuple]:
            rows = []
            for packed in bpe.encode_texts(texts, seen):
                ids = np.frombuffer(packed, "<u4")
                row = len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(bpe.decode(ids.tolist())).hexdigest()
                rows.append((*row, ids.astype("i8")) if with_ids else row)
            return rows

        return compute

    fields = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_texts(docs, text, build, fields + ", ids array<long>" * with_ids, (key,), TEXTS_AT_ONCE)
