"""A compressed FM-index (Ferragina and Manzini, 2000) over one shard's short word sequences.

All operations are vectorized and advance every search in the shard in lockstep.
"""

import numpy as np

from fitloom.llm.blocks import sizes_to_offsets, parent_indices


class BitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._before = sizes_to_offsets(np.bitwise_count(self._words))

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        return self._before[word_idx] + np.bitwise_count(
            self._words[word_idx] << (64 - (positions & 63)).view(np.uint64)
        )


class WaveletTree:
    """A weight-balanced wavelet tree over the symbols ``0..n``, each of which must occur in the sequence.

    Each node splits its symbols into halves of about equal total frequency, so frequent symbols are near the root and
    the bits per symbol are close to the entropy. A node's id is the first symbol of its right subtree; 0 denotes a leaf.
    """

    def __init__(self, symbols: np.ndarray):
        self.smaller = sizes_to_offsets(np.bincount(symbols))
        n_symbols = len(self.smaller) - 1
        self._children = np.zeros(2 * n_symbols, np.int32)
        self._starts = np.zeros(n_symbols, np.int64)
        lows, highs = np.array([0]), np.array([n_symbols])
        nodes = self._split(lows, highs)
        self._root = int(nodes[0])
        symbols, symbol_nodes = symbols.astype(np.int32), np.full(
            len(symbols), self._root, np.int32
        )
        levels, n_bits = [np.zeros(0, bool)], 0
        while nodes.any():
            lows = lows[nodes > 0]
            highs = highs[nodes > 0]
            nodes = nodes[nodes > 0]
            self._starts[nodes] = (
                n_bits + sizes_to_offsets(self.smaller[highs] - self.smaller[lows])[:-1]
            )
            child_slots = np.concatenate([2 * nodes, 2 * nodes + 1])
            lows = np.concatenate([lows, nodes])
            highs = np.concatenate([nodes, highs])
            nodes = self._children[child_slots] = self._split(lows, highs)
            is_right = symbols >= symbol_nodes
            levels.append(is_right)
            n_bits += len(is_right)
            symbol_nodes = self._children[2 * symbol_nodes + is_right]
            next_order = np.concatenate(
                [
                    np.flatnonzero((symbol_nodes > 0) & side)
                    for side in (~is_right, is_right)
                ]
            )
            symbols, symbol_nodes = symbols[next_order], symbol_nodes[next_order]
        self.n_bits = n_bits
        self._bits = BitVector(np.concatenate(levels))
        self._ones_ahead = self._bits.ones_before(self._starts)

    def _split(self, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        pivots = np.searchsorted(
            self.smaller, (self.smaller[lows] + self.smaller[highs]) // 2
        )
        return np.where(highs - lows > 1, np.clip(pivots, lows + 1, highs - 1), 0)

    def _descend(
        self, nodes: np.ndarray, symbols: np.ndarray, *positions: np.ndarray
    ) -> list[np.ndarray]:
        """Descend one level toward each symbol's leaf and return the child nodes and the positions within them."""
        is_right = symbols >= nodes
        starts = self._starts[nodes]
        base_ranks = self._ones_ahead[nodes]
        ranks = [self._bits.ones_before(starts + pos) - base_ranks for pos in positions]
        return [
            self._children[2 * nodes + is_right],
            *(np.where(is_right, n, pos - n) for n, pos in zip(ranks, positions)),
        ]

    def ranks(
        self, symbols: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count the occurrences of each symbol before ``lows`` and before ``highs``."""
        results = lows.copy(), highs.copy()
        active = np.arange(len(symbols) if self._root else 0)
        nodes = np.full(len(active), self._root)
        while len(active):
            nodes, lows, highs = self._descend(nodes, symbols, lows, highs)
            done, pending = np.flatnonzero(nodes == 0), np.flatnonzero(nodes)
            results[0][active[done]], results[1][active[done]] = lows[done], highs[done]
            active, nodes, symbols, lows, highs = (
                values[pending] for values in (active, nodes, symbols, lows, highs)
            )
        return results

    def holds_smaller(
        self, bounds: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> np.ndarray:
        """Return whether each range ``[lows, highs)`` contains a symbol less than its bound."""
        found = (highs > lows) & (bounds >= len(self._starts))
        active = np.flatnonzero((highs > lows) & ~found & (self._root > 0))
        nodes, bounds, lows, highs = (
            np.full(len(active), self._root),
            bounds[active],
            lows[active],
            highs[active],
        )
        while len(active):
            is_right, sizes = bounds >= nodes, highs - lows
            nodes, lows, highs = self._descend(nodes, bounds, lows, highs)
            has_smaller = is_right & (highs - lows < sizes)
            found[active[has_smaller]] = True
            pending = np.flatnonzero(~has_smaller & (nodes > 0) & (highs > lows))
            active, nodes, bounds, lows, highs = (
                values[pending] for values in (active, nodes, bounds, lows, highs)
            )
        return found


def _build_suffix_array(ranks: np.ndarray) -> np.ndarray:
    """Build the suffix array by generalized prefix doubling. The last symbol must be unique."""
    rank_bits = max(len(ranks), int(ranks.max())).bit_length()
    prefix_length = 1
    while True:
        keys = ranks
        for step in range(1, 63 // rank_bits):
            keys = keys << rank_bits
            keys[: max(0, len(ranks) - step * prefix_length)] |= ranks[
                step * prefix_length :
            ]
        prefix_length *= 63 // rank_bits
        order = np.argsort(keys)
        is_new_key = np.diff(keys[order]) != 0
        if is_new_key.all():
            return order
        ranks = np.empty_like(order)
        ranks[order] = sizes_to_offsets(is_new_key)


class FMIndex:
    """An index that stores the sequences' Burrows-Wheeler transform (BWT) and each suffix's owner as wavelet trees.

    ``symbols`` must contain every integer from 0 to its maximum, ``offsets`` marks the sequence boundaries, and
    ``owners`` gives each sequence's owner id, such as a document id. Neither the text nor the suffix array is stored.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, owners: np.ndarray):
        sentinels = np.arange(len(owners))
        # Terminate each sequence with a unique sentinel for suffix sorting. All sentinels map to symbol 0 in the BWT.
        text = np.insert(
            symbols.astype(np.int64) + len(sentinels), offsets[1:], sentinels
        )
        suffix_array = _build_suffix_array(text)
        self._size = len(text)
        self._preceding = WaveletTree(
            np.maximum(text[suffix_array - 1] - len(sentinels) + 1, 0)
        )
        self._owner_ids, owner_ranks = np.unique(owners, return_inverse=True)
        self._owners = WaveletTree(
            owner_ranks[parent_indices(offsets + np.arange(len(offsets)))][suffix_array]
        )

    def _longest_matches(self, symbols, starts, ends, bounds) -> np.ndarray:
        """Run a backward search from each end and return the longest match length among owners ranked below the bound."""
        lengths = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        lows, highs = np.zeros(len(ends), np.int64), np.full(len(ends), self._size)
        while len(active):
            positions = ends[active] - lengths[active] - 1
            targets = symbols[positions] + 1
            lows, highs = (
                self._preceding.smaller[targets] + n
                for n in self._preceding.ranks(targets, lows, highs)
            )
            is_match = self._owners.holds_smaller(bounds[active], lows, highs)
            lengths[active] += is_match
            pending = is_match & (positions > starts[active])
            active, lows, highs = active[pending], lows[pending], highs[pending]
        return lengths

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        owner_limits: np.ndarray,
        min_length: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the longest matches of at least ``min_length`` symbols for the queries ``symbols[starts:stops]``.

        A query only matches sequences whose owner id is less than its entry in ``owner_limits``. Returns the query
        index and the match's start and stop offsets within the query, sorted by query. End positions are scanned right
        to left, stopping once a match reaches the start of its query, since it contains all remaining matches.
        """
        bounds = np.searchsorted(self._owner_ids, owner_limits)
        queries = np.flatnonzero(stops - starts >= min_length)
        ends = (stops - starts)[queries]
        match_batches = [np.zeros((3, 0), np.int64)]
        while len(queries):
            lengths = self._longest_matches(
                symbols, starts[queries], starts[queries] + ends, bounds[queries]
            )
            match_batches.append(
                np.stack([queries, ends - lengths, ends])[:, lengths >= min_length]
            )
            pending = (lengths < ends) & (ends > min_length)
            queries = queries[pending]
            ends = ends[pending] - 1
        matches = np.concatenate(match_batches, axis=1)
        return tuple(matches[:, np.argsort(matches[0], kind="stable")])
