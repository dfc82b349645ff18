"""A gap-weighted subsequence kernel (Lodhi et al., JMLR 2002) and an SVM using its Nyström approximation."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from boreline.llm.arrays import (
    to_code_points,
    lengths_to_offsets,
    lengths_to_parent_indices,
    mix64,
)

_SLOT_BITS = 22
_MAX_BATCH_STRINGS = 4096
_NEWTON_STEPS = 40


@dataclass(frozen=True)
class SubsequenceKernel:
    """String kernel that measures similarity by shared subsequences of the given ``lengths``.

    A subsequence may skip up to ``max_gaps`` characters, each of which multiplies its weight by ``decay``.
    Each string is padded with a boundary character at both ends and normalised by the norm it would have if
    all its subsequences were distinct. Subsequences are mapped to slots by feature hashing.
    """

    lengths: tuple[int, ...] = (3, 4)
    max_gaps: int = 2
    decay: float = 0.8

    def project(
        self, strings: pa.Array, slot_lookup: np.ndarray, matrix: np.ndarray
    ) -> np.ndarray:
        """Return the weighted sum of ``matrix[slot_lookup[slot]]`` over each string's subsequences."""
        projections = [np.zeros((0, matrix.shape[1]), np.float32)]
        batch_size = max(_MAX_BATCH_STRINGS // matrix.shape[1], 32)
        for start in range(0, len(strings), batch_size):
            batch = strings[start : start + batch_size]
            position_sums = sum(
                weight * matrix.take(slot_lookup.take(slots), axis=0)
                for slots, weight in self.subsequences(batch)
            )
            lengths = pc.utf8_length(batch).to_numpy() + 2
            projections.append(
                np.add.reduceat(position_sums, lengths_to_offsets(lengths)[:-1])
                / self.norms(lengths)[:, None]
            )
        return np.concatenate(projections)

    def features(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the slots used by the strings (empty slot 0 first) and a slot-by-string weight matrix."""
        lengths = pc.utf8_length(strings).to_numpy() + 2
        slots, weights = zip(*self.subsequences(strings), strict=True)
        used_slots = np.union1d([0], slots)
        matrix = np.zeros((len(used_slots), len(strings)), np.float32)
        np.add.at(
            matrix,
            (np.searchsorted(used_slots, slots), lengths_to_parent_indices(lengths)),
            np.array(weights)[:, None],
        )
        matrix[0] = 0
        matrix /= self.norms(lengths)
        return used_slots, matrix

    def subsequences(
        self, strings: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.float32]]:
        """Yield ``(slots, weight)`` for each gap pattern, with one slot per start position.

        The slot is 0 where the subsequence would run past the end of its string.
        """
        code_points, row_indices = to_code_points(strings, " ")
        remaining_chars = np.cumsum(np.bincount(row_indices))[row_indices] - np.arange(
            len(code_points)
        )
        padded = np.pad(code_points, (0, max(self.lengths) + self.max_gaps)).astype(
            np.uint64
        )
        position_hashes = [
            mix64(padded + np.uint64(pos << 32)).astype(np.uint32)
            for pos in range(max(self.lengths))
        ]
        for offsets, weight in self._patterns():
            hashes = sum(
                position_hashes[pos][offset : offset + len(code_points)]
                for pos, offset in enumerate(offsets)
            )
            yield (hashes >> (32 - _SLOT_BITS)) * (
                remaining_chars > offsets[-1]
            ), weight

    def norms(self, lengths: np.ndarray) -> np.ndarray:
        squared_norms = sum(
            weight**2 * np.maximum(lengths - offsets[-1], 0)
            for offsets, weight in self._patterns()
        )
        return np.sqrt(np.maximum(squared_norms, 1), dtype=np.float32)

    def _patterns(self) -> Iterator[tuple[tuple[int, ...], np.float32]]:
        for length in self.lengths:
            for tail_offsets in combinations(
                range(1, length + self.max_gaps), length - 1
            ):
                offsets = (0, *tail_offsets)
                yield offsets, np.float32(self.decay ** (offsets[-1] + 1 - length))


@dataclass(frozen=True)
class StringSvm:
    """A fitted string-kernel SVM, with the landmark coefficients collapsed into one weight per subsequence slot."""

    kernel: SubsequenceKernel
    slots: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        landmarks: Sequence[str],
        strings: Sequence[str],
        signed_costs: np.ndarray,
    ) -> "StringSvm":
        """Minimise the squared hinge loss in the span of the landmarks.

        The sign of each cost is the string's class label, and its magnitude is the sample weight.
        """
        slots, landmark_features = kernel.features(pa.array(landmarks))
        gram = kernel.project(
            pa.array([*landmarks, *strings]),
            _build_slot_lookup(slots),
            landmark_features,
        ).astype(float)
        eigenvalues, eigenvectors = np.linalg.eigh(gram[: len(landmarks)])
        whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )
        solution = _fit_squared_hinge(
            gram[len(landmarks) :] @ whitening,
            np.sign(signed_costs),
            np.abs(signed_costs),
        )
        return cls(
            kernel,
            slots,
            landmark_features @ (whitening @ solution[:-1]).astype(np.float32),
            float(solution[-1]),
        )

    def margins(self, strings: pa.Array) -> np.ndarray:
        """Return the decision value for each string. Positive values indicate the positive class."""
        return (
            self.kernel.project(
                strings, _build_slot_lookup(self.slots), self.weights[:, None]
            )[:, 0]
            + self.bias
        )


def _build_slot_lookup(slots: np.ndarray) -> np.ndarray:
    """Build an array that maps every possible slot to its index in ``slots``, or to 0 if absent."""
    slot_lookup = np.zeros(1 << _SLOT_BITS, np.int32)
    slot_lookup[slots] = np.arange(len(slots))
    return slot_lookup


def _fit_squared_hinge(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a linear SVM by Newton's method on the samples inside the margin. Return the weights, then the bias."""
    features = np.column_stack([features, np.ones(len(features))]) * labels[:, None]
    l2_penalty = np.append(np.ones(features.shape[1] - 1), 1e-6)

    def loss(solution: np.ndarray) -> float:
        return (
            l2_penalty @ solution**2
            + sample_weights @ np.maximum(1 - features @ solution, 0) ** 2
        )

    solution = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        violates_margin = features @ solution < 1
        weighted = features[violates_margin].T * sample_weights[violates_margin]
        step = (
            np.linalg.solve(
                weighted @ features[violates_margin] + np.diag(l2_penalty),
                weighted.sum(axis=1),
            )
            - solution
        )
        if np.abs(step).max() < 1e-6:
            break
        solution = min(
            (solution + step / 2**halvings for halvings in range(8)), key=loss
        )
    return solution
