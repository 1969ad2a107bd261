"""Sequence packing by power-of-two decomposition (Pouransari et al., 2024, "Dataset Decomposition").

A document of 4,109 tokens is split into sequences of 4,096, 8, 4 and 1. Sequences are bucketed by length, and a
trainer samples each batch from one bucket. No sequence needs padding or crosses a document boundary.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foreglass.llm.bpe import ID_TYPE
from foreglass.llm.columns import bind

_DOCUMENTS_PER_SHARD = 256


def pack(
    encoded: DataFrame,
    max_length: int = 4096,
    eos_id: int = 2,
    n_documents: int | None = None,
) -> DataFrame:
    """Append ``eos_id`` to each row's ``token_ids`` and split the result into sequences, longest first.

    Returns one row per sequence: ``doc_id``, ``start`` (token offset in the document), ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (always 0), ``bucket`` (log2 of the length) and ``token_ids``.
    Rows are grouped by bucket and shuffled within it. Sequence ids are unique and deterministic, but not consecutive.
    ``n_documents`` sets the number of independently numbered shards; passing it avoids a count of ``encoded``.

    Null or empty ``token_ids`` produce one sequence containing only the EOS token. Every row is packed, including
    duplicates and rows with a null id. Other columns are ignored.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}.")
    n_buckets = max_length.bit_length()
    n_shards = max(
        1,
        math.ceil(
            (encoded.count() if n_documents is None else n_documents)
            / _DOCUMENTS_PER_SHARD
        ),
    )

    ids_with_eos = F.concat(
        F.coalesce("token_ids", F.lit(b"")), F.lit(np.array(eos_id, ID_TYPE).tobytes())
    )
    chunks = encoded.select(
        "doc_id", F.inline(bind(ids_with_eos, lambda ids: _pieces(ids, max_length)))
    ).withColumns(
        {
            "ids_crc32": F.crc32("token_ids"),
            "bucket": F.bit_count(F.col("length") - 1),
            "shard": F.pmod(F.xxhash64("doc_id", "start"), F.lit(n_shards)),
        }
    )
    sort_keys = (
        F.xxhash64("start", "doc_id"),
        "doc_id",
        "start",
        "ids_crc32",
        "doc_tokens",
    )
    row_index = (
        F.row_number()
        .over(Window.partitionBy("bucket", "shard").orderBy(*sort_keys))
        .cast("long")
        - 1
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        ((row_index * n_shards + F.col("shard")) * n_buckets + F.col("bucket")).alias(
            "sequence_id"
        ),
        F.lit(0).cast("long").alias("offset"),
        "bucket",
        "token_ids",
    )


def _pieces(ids: Column, max_length: int) -> Column:
    """Split ``ids`` into chunks of ``max_length``, followed by one chunk per set bit of the remaining length."""
    n_tokens = (F.octet_length(ids) / ID_TYPE.itemsize).cast("long")

    def build_chunk(start: Column, length: Column) -> Column:
        chunk_ids = F.substring(
            ids, start * ID_TYPE.itemsize + 1, length * ID_TYPE.itemsize
        )
        return F.struct(
            start.alias("start"),
            length.alias("length"),
            n_tokens.alias("doc_tokens"),
            chunk_ids.alias("token_ids"),
        )

    full_lengths = F.array_repeat(
        F.lit(max_length).cast("long"), (n_tokens / max_length).cast("int")
    )
    powers_of_two = F.lit(
        [max_length >> shift for shift in range(1, max_length.bit_length())]
    ).cast("array<long>")
    remainder_lengths = F.filter(
        powers_of_two, lambda length: n_tokens.bitwiseAND(length) != 0
    )
    return F.concat(
        F.transform(full_lengths, lambda length, i: build_chunk(i * length, length)),
        F.transform(
            remainder_lengths,
            lambda length: build_chunk(n_tokens - n_tokens % (2 * length), length),
        ),
    )
