"""Vectorized byte-pair encoding (BPE) using speculative tokenization and verification.

A token sequence is the encoding of its bytes if and only if every adjacent pair is the encoding of its own
bytes. Words are therefore tokenized by greedy longest match, all adjacent pairs are verified in one batch, and
only the words that fail are re-encoded with pairwise merges.

Words are concatenated in one byte array. An encoding is an array of the same length that holds each token's
id at its start position and `INSIDE` everywhere else.
"""

from collections.abc import Sequence
from heapq import heappop, heappush

import numpy as np
import pandas as pd

from chartmill.llm.arrays import concat_ranges

INSIDE = -1

_NO_MERGE_RANK = np.iinfo(np.int32).max

# Words up to this length use the vectorized merge. It takes one pass per merge, which is too slow for long words.
_SHORT_WORD_LENGTH = 64


class BpeVocabulary:
    """A BPE vocabulary, built from each token's bytes (indexed by id) and the id pairs to merge (in rank order)."""

    def __init__(self, tokens: Sequence[bytes], merges: Sequence[tuple[int, int]]):
        ids = {token: token_id for token_id, token in enumerate(tokens)}
        left_ids, right_ids = np.array(merges, np.int64).reshape(-1, 2).T
        self._size = len(tokens)
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)])
        self._merged = np.array(
            [ids[tokens[left] + tokens[right]] for left, right in merges], np.int64
        )
        self._pairs = pd.Index(left_ids * self._size + right_ids)

        # For each token, store the rank of the merge that creates it (-1 for a single byte) and its two parts.
        ranks = np.arange(len(merges))
        self._made_at, self._left, self._right = np.full((3, self._size), -1)
        (
            self._made_at[self._merged],
            self._left[self._merged],
            self._right[self._merged],
        ) = (ranks, left_ids, right_ids)
        max_part_ranks = np.maximum(self._made_at[left_ids], self._made_at[right_ids])
        if len(set(self._merged)) < len(merges) or (max_part_ranks >= ranks).any():
            raise ValueError(
                "each token must be made by one merge, after the merges that make its parts"
            )

        # A token is a candidate for greedy matching only if its own bytes encode to it.
        candidates = set(self._byte_ids.tolist())
        valid_merge_mask = self._stay_apart(left_ids, right_ids, ranks)
        for token, parts, is_valid in zip(
            self._merged.tolist(), merges, valid_merge_mask, strict=True
        ):
            if is_valid and candidates.issuperset(parts):
                candidates.add(token)

        # Build a trie of the candidates. Nodes 0 to 255 are the single bytes, and edge n leads to node 256 + n.
        prefixes = {
            tokens[token][: end + 1]
            for token in candidates
            for end in range(len(tokens[token]))
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
            )
        }
        self._edges = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in list(nodes)[256:]],
            np.int64,
        )
        self._node_tokens = np.array(
            [
                ids[prefix] if ids.get(prefix) in candidates else INSIDE
                for prefix in nodes
            ]
        )

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Encode the words in `data` delimited by `offsets`. Words must not be empty."""
        sizes = np.diff(offsets)
        encoding = self.propose(data, offsets)
        positions = np.flatnonzero(encoding != INSIDE)
        tokens = encoding[positions]
        word_ids = np.repeat(np.arange(len(sizes)), sizes)[positions]
        pair_starts = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        failed_words = np.unique(
            word_ids[
                pair_starts[
                    ~self.compatible(tokens[pair_starts], tokens[pair_starts + 1])
                ]
            ]
        )
        fallback_positions = concat_ranges(offsets[failed_words], sizes[failed_words])
        encoding[fallback_positions] = self.merge(
            data[fallback_positions], sizes[failed_words]
        )
        return encoding

    def propose(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokenize each word from left to right by greedy longest match."""
        tokens, ends = self._longest_matches(
            data, np.repeat(offsets[1:], np.diff(offsets))
        )
        is_start = np.zeros(len(data) + 1, bool)
        is_start[offsets] = True
        jumps = np.append(ends, len(data))
        while not is_start[targets := jumps[is_start]].all():
            is_start[targets] = True
            jumps = jumps[jumps]
        return np.where(is_start[:-1], tokens, INSIDE)

    def compatible(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Check whether each token pair's concatenated bytes encode to exactly that pair."""
        return self._stay_apart(
            left_ids, right_ids, np.full(len(left_ids), _NO_MERGE_RANK)
        )

    def merge(self, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Encode words exactly by repeatedly merging the adjacent pair with the lowest rank, leftmost first."""
        encoding = self._byte_ids[data]
        starts = np.cumsum(sizes) - sizes
        is_short = sizes <= _SHORT_WORD_LENGTH
        short_idx = concat_ranges(starts[is_short], sizes[is_short])
        encoding[short_idx] = self._merge_side_by_side(
            encoding[short_idx], np.repeat(starts[is_short], sizes[is_short])
        )
        for start, size in zip(starts[~is_short], sizes[~is_short], strict=True):
            encoding[start : start + size] = self._merge_by_queue(
                encoding[start : start + size].tolist()
            )
        return encoding

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left_ids * self._size + right_ids)
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks)

    def _longest_matches(
        self, data: np.ndarray, word_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest matching token at each byte position, and its end offset."""
        tokens = self._byte_ids[data]
        ends = np.arange(1, len(data) + 1)
        starts = np.arange(len(data))
        nodes = data.astype(np.int64)
        depth = 1
        while len(starts):
            has_more = starts + depth < word_ends[starts]
            starts = starts[has_more]
            edges = self._edges.get_indexer(
                nodes[has_more] * 256 + data[starts + depth]
            )
            starts = starts[edges >= 0]
            nodes = edges[edges >= 0] + 256
            depth = depth + 1
            is_token = self._node_tokens[nodes] != INSIDE
            match_starts = starts[is_token]
            tokens[match_starts], ends[match_starts] = (
                self._node_tokens[nodes[is_token]],
                match_starts + depth,
            )
        return tokens, ends

    def _stay_apart(
        self, left_ids: np.ndarray, right_ids: np.ndarray, rank_limits: np.ndarray
    ) -> np.ndarray:
        """Check, for each token pair, that no merge ranked below its limit crosses the token boundary.

        Merges at the boundary are undone, latest first. The two parts that become adjacent must not merge
        earlier than the merge just undone; on equal ranks, the leftmost merge applies first.
        """
        is_separate = np.ones(len(left_ids), bool)
        pending = np.arange(len(left_ids))
        while len(pending):
            crosses_boundary = self._ranks(left_ids, right_ids) < rank_limits
            is_separate[pending[crosses_boundary]] = False
            left_ranks = self._made_at[left_ids]
            right_ranks = self._made_at[right_ids]
            undo_left = left_ranks > right_ranks
            is_active = ~crosses_boundary & (np.maximum(left_ranks, right_ranks) >= 0)
            rank_limits = np.where(undo_left, left_ranks, right_ranks + 1)[is_active]
            left_ids = np.where(undo_left, self._right[left_ids], left_ids)[is_active]
            right_ids = np.where(undo_left, right_ids, self._left[right_ids])[is_active]
            pending = pending[is_active]
        return is_separate

    def _merge_side_by_side(
        self, encoding: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Merge words in vectorized passes, each applying the next merge of every unfinished word."""
        positions = np.arange(len(encoding))
        while len(positions):
            tokens = encoding[positions]
            word_starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            ranks = self._ranks(tokens, np.roll(tokens, -1))
            ranks[word_starts - 1] = _NO_MERGE_RANK
            best_ranks, best_idx = np.divmod(
                np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), word_starts),
                2**32,
            )
            can_merge = best_ranks < _NO_MERGE_RANK
            best_idx = best_idx[can_merge]
            encoding[positions[best_idx]], encoding[positions[best_idx + 1]] = (
                self._merged[best_ranks[can_merge]],
                INSIDE,
            )
            is_active = np.repeat(can_merge, np.diff(word_starts, append=len(word_ids)))
            is_active[best_idx + 1] = False
            positions = positions[is_active]
            word_ids = word_ids[is_active]
        return encoding

    def _merge_by_queue(self, word: list[int]) -> list[int]:
        tokens = [*word, INSIDE]
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(word)))
        queue: list[tuple[int, int]] = []

        def get_pair_rank(pos: int) -> int | None:
            if tokens[pos] == INSIDE or tokens[next_pos[pos]] == INSIDE:
                return None
            pair_key = tokens[pos] * self._size + tokens[next_pos[pos]]
            return self._pairs.get_loc(pair_key) if pair_key in self._pairs else None

        def enqueue_pair(pos: int) -> None:
            if (rank := get_pair_rank(pos)) is not None:
                heappush(queue, (rank, pos))

        for pos in range(len(word)):
            enqueue_pair(pos)
        while queue:
            rank, pos = heappop(queue)
            if get_pair_rank(pos) == rank:
                right_pos = next_pos[pos]
                tokens[pos], tokens[right_pos] = int(self._merged[rank]), INSIDE
                next_pos[pos] = next_pos[right_pos]
                prev_pos[next_pos[pos]] = pos
                enqueue_pair(prev_pos[pos])
                enqueue_pair(pos)
        return tokens[:-1]
