"""All ways to build words from the pieces of a subword vocabulary, weighed together."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Words worked on at once, and their bytes with padding; a longer word is alone.
BLOCK = 4096
BLOCK_BYTES = 2**18
# Ends whose matching pieces are held at once while pieces are counted.
SECTION = 256
# Leading bits of a hash that tell most strings from all pieces.
MARKED_BITS = 20

_STEP = np.uint64(0x9E3779B97F4A7C15)


def piece_hash(piece: bytes) -> int:
    value = 0
    for byte in piece:
        value = (value * int(_STEP) + byte + 1) % 2**64
    return value


class Lattice:
    """Probability of a word, summed over every segmentation into scored pieces.

    Words start with a blank, so a text's pieces determine its words. All single
    bytes are pieces, so every word has a probability.
    """

    def __init__(self, pieces: Sequence[bytes], scores: np.ndarray):
        hashes = np.array([piece_hash(piece) for piece in pieces], np.uint64)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.marked = np.zeros(2**MARKED_BITS, bool)
        self.marked[self.hashes >> np.uint64(64 - MARKED_BITS)] = True
        self.longest = max(map(len, pieces))
        self.rescore(scores)

    def rescore(self, scores: np.ndarray) -> None:
        """Natural logarithms of the pieces' probabilities, in the order given at first."""
        self.scores = np.asarray(scores, np.float64)[self.order]

    def _blocks(self, words: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Words of similar length together: their places in ``words``, lengths and bytes."""
        lengths = np.array([len(word) + 1 for word in words])
        order = np.argsort(lengths, kind="stable")
        start = 0
        while start < len(order):
            some = order[start : start + BLOCK]
            # Very long words get blocks of their own, so that padding stays small.
            some = some[: max(1, int(np.searchsorted(lengths[some], 2 * lengths[some[0]] + 16)))]
            some = some[: max(1, int((lengths[some] * np.arange(1, len(some) + 1) <= BLOCK_BYTES).sum()))]
            width = int(lengths[some[-1]])
            joined = b"".join((b" " + words[i]).ljust(width, b"\0") for i in some)
            yield some, lengths[some], np.frombuffer(joined, np.uint8).reshape(len(some), width).T
            start += len(some)

    def _ending(
        self, letters: np.ndarray, after: int = 0, last: int | None = None
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each end behind ``after``, up to ``last``: its first start, then the matching piece (or -1) and its score by start."""
        open_hashes = np.empty((0, letters.shape[1]), np.uint64)
        for end in range(max(0, after + 1 - self.longest) + 1, min(len(letters), last or len(letters)) + 1):
            fresh = np.zeros((1, letters.shape[1]), np.uint64)
            open_hashes = np.concatenate([open_hashes[-(self.longest - 1) :], fresh]) * _STEP + (letters[end - 1] + np.uint64(1))
            if end <= after:
                continue  # only opens the pieces that reach into the section
            # Few strings are pieces, so only those with a piece's leading bits are searched for.
            likely = np.flatnonzero(self.marked[open_hashes >> np.uint64(64 - MARKED_BITS)])
            hashes = open_hashes.ravel()[likely]
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            same = self.hashes[at] == hashes
            likely, at = likely[same], at[same]
            found, scores = np.full(open_hashes.shape, -1), np.full(open_hashes.shape, -np.inf)
            found.ravel()[likely], scores.ravel()[likely] = at, self.scores[at]
            yield end - len(open_hashes), found, scores

    @staticmethod
    def _sum(terms: np.ndarray) -> np.ndarray:
        most = terms.max(axis=0)
        return most + np.log(np.exp(terms - most).sum(axis=0))

    def log_probability(self, words: Sequence[bytes]) -> np.ndarray:
        """Forward recursion in log space: natural logarithm of each word's probability."""
        out = np.empty(len(words))
        for places, lengths, letters in self._blocks(words):
            # Only the ends that the longest piece reaches back to are needed to go on.
            reached = np.zeros((1, len(places)))
            for end, (_, _, scores) in enumerate(self._ending(letters), 1):
                total = self._sum(reached[-len(scores) :] + scores)
                out[places[lengths == end]] = total[lengths == end]
                reached = np.concatenate([reached[-self.longest:], total[None]])
        return out

    def expected_counts(self, words: Sequence[bytes], weights: np.ndarray) -> np.ndarray:
        """How often each piece occurs in the words, over all segmentations by probability.

        Matching pieces are held for one section of the words at a time and found
        again on the way back, so words may have any length.
        """
        counts = np.zeros(len(self.hashes))
        for places, lengths, letters in self._blocks(words):
            sections = range(0, len(letters), SECTION)
            arcs: list[tuple[int, np.ndarray, np.ndarray]] = []
            reached = np.zeros((len(letters) + 1, len(places)))
            for first in sections:
                arcs = list(self._ending(letters, first, first + SECTION))
                for end, (start, _, scores) in enumerate(arcs, first + 1):
                    reached[end] = self._sum(reached[start:end] + scores)
            passed = np.zeros_like(reached)
            passed[lengths, np.arange(len(places))] = weights[places]
            for first in reversed(sections):
                if first != sections[-1]:
                    arcs = list(self._ending(letters, first, first + SECTION))
                for end in range(first + len(arcs), first, -1):
                    start, found, scores = arcs[end - first - 1]
                    share = passed[end] * np.exp(reached[start:end] + scores - reached[end])
                    passed[start:end] += share
                    counts += np.bincount(found[found >= 0], share[found >= 0], len(counts))
        out = np.empty_like(counts)
        out[self.order] = counts
        return out
