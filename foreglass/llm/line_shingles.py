"""NumPy implementation of line MinHash and Jaccard similarity, for clusters whose executors can run Python."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreglass.llm.batches import (
    get_utf8_buffers,
    to_list_array,
    map_slices,
    mix,
    lengths_to_offsets,
    with_computed_columns,
)
from foreglass.llm.line_dedup import LineMinHash, LineReader, LineSignatures
from foreglass.runtime import materialize

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
# Each permutation makes one pass over a slice's hashes, so they should fit in the CPU cache.
_SLICE_BYTES = 1 << 16


@dataclass(frozen=True)
class VectorisedLineMinHash(LineMinHash):
    """Vectorised ``LineMinHash`` with the same shingling, banding and threshold."""

    def index(
        self, lines: DataFrame, line_reader: LineReader | None = None
    ) -> LineSignatures:
        """Compute MinHash signatures for ``item, text`` rows and detect duplicate items in the same scan.

        ``line_reader`` is unused, as there is no second pass.
        """
        # Multiplying by an odd number permutes the 32-bit integers.
        multipliers = (
            np.random.default_rng(self.seed).integers(
                0, 2**32, self.n_bands * self.band_rows, np.uint32
            )
            | 1
        )

        def compute_signatures(texts: pa.StringArray, items: pa.Int64Array) -> list:
            hashes, starts = shingle_hashes(texts, self.shingle_chars)
            hashes32 = hashes.astype(np.uint32)
            minhashes = np.column_stack(
                [
                    np.minimum.reduceat(hashes32 * multiplier, starts)
                    for multiplier in multipliers
                ]
            )
            bands = np.arange(self.n_bands, dtype=np.uint64)
            for band_row in np.hsplit(minhashes, self.band_rows):
                bands = mix(bands + band_row)
            return [
                items,
                to_list_array(
                    bands.ravel().view(np.int64), np.full(len(texts), self.n_bands)
                ),
            ]

        input_cols = [F.col("text"), F.col("item")]
        signatures = map_slices(
            lines,
            input_cols,
            "item long, bands array<long>",
            compute_signatures,
            _SLICE_BYTES,
        )
        signature_counts = materialize(
            signatures.groupBy("item", "bands").count(), "line-signatures"
        )
        return LineSignatures(
            signature_counts.drop("count"),
            signature_counts.filter("count > 1").select("item"),
        )

    def shingles(self, lines: DataFrame) -> DataFrame:
        """Add ``hashes``, the distinct shingle hashes of ``text``, and ``mass``, their count."""

        def compute_shingles(texts: pa.StringArray) -> list:
            shingle_sets = self._sets(texts)
            return [
                [hashes.view(np.int64) for hashes in shingle_sets],
                list(map(len, shingle_sets)),
            ]

        return with_computed_columns(
            lines,
            [F.col("text")],
            "hashes array<long>, mass int",
            compute_shingles,
            _SLICE_BYTES,
        )

    def compare(self, pairs: DataFrame) -> DataFrame:
        """Add the exact Jaccard ``similarity`` of the shingle sets of ``text_a`` and ``text_b``."""

        def compute_similarity(*text_arrays: pa.StringArray) -> list:
            return [list(map(_jaccard, *map(self._sets, text_arrays)))]

        return with_computed_columns(
            pairs,
            [F.col("text_a"), F.col("text_b")],
            "similarity double",
            compute_similarity,
            _SLICE_BYTES,
        )

    def _sets(self, texts: pa.StringArray) -> list[np.ndarray]:
        hashes, starts = shingle_hashes(texts, self.shingle_chars)
        return [
            _sorted_unique(line_hashes) for line_hashes in np.split(hashes, starts[1:])
        ]


def shingle_hashes(
    lines: pa.StringArray, n_chars: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit hashes of all shingles of ``n_chars`` code points, and each line's start offset."""
    # Lines never contain a newline, so padding a short line with newlines cannot make it collide with another.
    padded = pc.utf8_rpad(lines, n_chars, "\n")
    lengths = pc.utf8_length(padded).to_numpy()
    joined = str(get_utf8_buffers(padded)[0], "utf-8") + "\n" * (n_chars - 1)
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.uint64)
    hashes = np.zeros(lengths.sum(), np.uint64)
    for i in range(n_chars):
        hashes *= _HASH_BASE
        hashes += code_points[i : i + len(hashes)]
    cross_line_indices = lengths_to_offsets(lengths)[1:, None] - np.arange(1, n_chars)
    return (
        mix(np.delete(hashes, cross_line_indices.ravel())),
        lengths_to_offsets(lengths - n_chars + 1)[:-1],
    )


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]


def _jaccard(a: np.ndarray, b: np.ndarray) -> float:
    union_size = len(_sorted_unique(np.concatenate([a, b])))
    return (len(a) + len(b) - union_size) / union_size
