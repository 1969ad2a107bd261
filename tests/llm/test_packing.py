import zlib

import numpy as np
import pytest

from foreglass.llm.packing import pack
from foreglass.runtime import create_local_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import records, rows

LENGTHS = [0, 1, 6, 4094, 4095, 4096, 4108, 100_000]


@pytest.fixture(scope="module")
def encoded(spark):
    input_rows = [(n, np.arange(n, dtype="<u4").tobytes()) for n in LENGTHS]
    return with_conflicting_columns(
        create_local_df(
            spark, [*input_rows, *[(None, None)] * 2], "doc_id long, token_ids binary"
        )
    )


def test_chunks_follow_binary_decomposition_and_contain_each_token_once(encoded):
    chunks = records(pack(encoded).orderBy("start"))
    for n in LENGTHS:
        ids = np.array([*range(n), 2], "<u4")
        doc_chunks = [chunk for chunk in chunks if chunk["doc_id"] == n]
        remainder_lengths = [
            2**bit for bit in reversed(range(12)) if len(ids) >> bit & 1
        ]
        assert [chunk["length"] for chunk in doc_chunks] == [4096] * (
            len(ids) // 4096
        ) + remainder_lengths
        assert b"".join(chunk["token_ids"] for chunk in doc_chunks) == ids.tobytes()
        for chunk in doc_chunks:
            assert chunk["ids_crc32"] == zlib.crc32(
                ids[chunk["start"] :][: chunk["length"]].tobytes()
            )
            assert (chunk["doc_tokens"], chunk["offset"], 2 ** chunk["bucket"]) == (
                len(ids),
                0,
                chunk["length"],
            )
    assert [chunk["length"] for chunk in chunks if chunk["doc_id"] is None] == [1, 1]
    assert len({chunk["sequence_id"] for chunk in chunks}) == len(chunks)


def test_sequence_ids_are_unique_across_shards_and_independent_of_partitioning(encoded):
    single_partition, multi_partition = (
        rows(
            pack(encoded.repartition(n), n_documents=10_000), "sequence_id", "ids_crc32"
        )
        for n in (1, 5)
    )
    assert single_partition == multi_partition and len(dict(single_partition)) == len(
        single_partition
    )


def test_rejects_non_power_of_two_max_length(encoded):
    with pytest.raises(ValueError, match="power of two"):
        pack(encoded, max_length=1000)
