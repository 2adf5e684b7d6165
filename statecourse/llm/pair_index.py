"""Vectorised byte-pair merges over many words, using an inverted index of pair positions."""

import heapq
from itertools import pairwise

import numpy as np

from statecourse.llm.batches import lengths_to_offsets

# Sentinel for word boundaries and for positions vacated by a merge.
_GAP = -1
_NO_MERGE = -1


class MergeTable:
    """A tokenizer's merge rules, as (left, right, merged) token ids in rank order."""

    def __init__(self, rules: np.ndarray):
        self._rules = np.asarray(rules, np.int32).reshape(-1, 3)
        left, right, merged = self._rules.T
        ranks = np.arange(len(merged))
        creation_rank = np.full(self._rules.max(initial=0) + 1, -1)
        creation_rank[merged] = ranks
        if (creation_rank[merged] != ranks).any() or (
            np.maximum(creation_rank[left], creation_rank[right]) >= ranks
        ).any():
            raise ValueError(
                "each token must come from one merge, ranked before the merges that use it"
            )
        self._n_tokens = len(creation_rank)
        # One CSR-style index per side of a pair, keyed by the token on that side: (offsets, ranks, partner tokens).
        self._sides = []
        for key_tokens, partner_tokens in [(left, right), (right, left)]:
            order = np.argsort(key_tokens)
            self._sides.append(
                (
                    lengths_to_offsets(
                        np.bincount(key_tokens, minlength=self._n_tokens)
                    ),
                    order,
                    partner_tokens[order],
                )
            )

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges within each word of ``symbols``, lowest rank first and then leftmost first.

        All words share one doubly linked list. An index maps each pair's rank to its positions, and a
        min-heap holds the pending ranks. Each step merges all occurrences of the lowest rank and indexes
        the new pairs. Stale entries are discarded lazily when their rank is popped.
        """
        tokens = np.insert(symbols.astype(np.int32), offsets, _GAP)
        next_pos = np.arange(1, len(tokens) + 1, dtype=np.int32)
        prev_pos = next_pos - 2
        positions_by_rank: dict[int, list[np.ndarray]] = {}
        rank_heap: list[int] = []
        # The last slot is reserved for _GAP (index -1).
        rank_by_partner = np.full(
            max(self._n_tokens, tokens.max(initial=0) + 1) + 1, _NO_MERGE, np.int32
        )

        def lookup_pair_ranks(
            token: int, side: int, neighbour_positions: np.ndarray
        ) -> np.ndarray:
            rule_offsets, ranks, partner_tokens = self._sides[side]
            rule_slice = slice(rule_offsets[token], rule_offsets[token + 1])
            rank_by_partner[partner_tokens[rule_slice]] = ranks[rule_slice]
            pair_ranks = rank_by_partner.take(tokens.take(neighbour_positions))
            rank_by_partner[partner_tokens[rule_slice]] = _NO_MERGE
            return pair_ranks

        def index_pairs(positions: np.ndarray, ranks: np.ndarray) -> None:
            entries = ranks.astype(np.int64)
            entries <<= 32
            entries |= positions
            entries = entries.compress(ranks != _NO_MERGE)
            if not len(entries):
                return
            entries.sort()
            ranks = entries >> 32
            positions = entries.astype(np.int32)
            starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
            for rank, (start, end) in zip(
                ranks[starts].tolist(), pairwise([*starts, len(ranks)])
            ):
                if rank not in positions_by_rank:
                    positions_by_rank[rank] = []
                    heapq.heappush(rank_heap, rank)
                positions_by_rank[rank].append(positions[start:end])

        index_pairs(prev_pos[1:], self._first_ranks(tokens, len(rank_by_partner)))
        while rank_heap:
            rank = heapq.heappop(rank_heap)
            left, right, merged = self._rules[rank].tolist()
            positions = np.concatenate(positions_by_rank.pop(rank), dtype=np.intp)
            positions = positions.compress(tokens.take(positions) == left)
            positions = positions.compress(
                tokens.take(next_pos.take(positions)) == right
            )
            if not len(positions):
                continue
            if left == right:
                positions = _drop_overlapping_pairs(np.sort(positions), next_pos)
            vacated = next_pos.take(positions).astype(np.intp)
            successors = next_pos.take(vacated).astype(np.intp)
            tokens[positions], tokens[vacated] = merged, _GAP
            next_pos[positions], prev_pos[successors] = successors, positions
            predecessors = prev_pos.take(positions)
            predecessors = predecessors.compress(tokens.take(predecessors) != merged)
            ranks = [
                lookup_pair_ranks(merged, 0, successors),
                lookup_pair_ranks(merged, 1, predecessors),
            ]
            index_pairs(
                np.concatenate([positions, predecessors]), np.concatenate(ranks)
            )

        is_token = tokens != _GAP
        return (
            tokens[is_token],
            lengths_to_offsets(is_token)[offsets + np.arange(len(offsets))],
        )

    def _first_ranks(self, tokens: np.ndarray, n_slots: int) -> np.ndarray:
        """Return the merge rank of each adjacent pair. The initial alphabet is small enough for a dense pair table."""
        present = np.zeros(n_slots, bool)
        present[tokens] = True
        alphabet_index = np.cumsum(present, dtype=np.int32) - 1
        alphabet_size = int(present.sum())
        left, right, _ = self._rules.T
        ranks = np.flatnonzero(present[left] & present[right])
        rank_table = np.full(alphabet_size**2, _NO_MERGE, np.int32)
        rank_table[
            alphabet_index[left[ranks]] * alphabet_size + alphabet_index[right[ranks]]
        ] = ranks
        codes = alphabet_index[tokens]
        return rank_table[codes[:-1] * alphabet_size + codes[1:]]


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of identical tokens, since overlapping pairs cannot both merge."""
    indices = np.arange(len(positions))
    is_run_start = np.append(True, next_pos[positions[:-1]] != positions[1:])
    return positions[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]
