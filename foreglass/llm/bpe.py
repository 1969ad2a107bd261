"""BPE encoding and decoding, with a corpus's frequent words compiled into a memory-mapped transducer.

Token ids are stored in the format training code expects: a binary column of little-endian unsigned 32-bit integers.

Rows are processed independently and without truncation, so duplicate rows produce duplicate results and empty input
produces empty output. Nulls are treated as empty values. Output columns replace input columns of the same name.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreglass.llm.batches import (
    get_utf8_buffers,
    to_list_array,
    map_slices,
    with_computed_columns,
)
from foreglass.llm.columns import clean_utf8
from foreglass.llm.merges import SHORT_WORD_BYTES
from foreglass.llm.transducer import CELL_DTYPE, compile_transducer
from foreglass.llm.vocabulary import Vocabulary
from foreglass.runtime import new_scratch_path, repartition_if_small
from foreglass.sources import filesystem

ID_TYPE = np.dtype("<u4")


@dataclass(frozen=True)
class Lexicon:
    """A compiled transducer that Spark distributes to every executor, including those added later."""

    file_name: str

    def mapped(self) -> np.ndarray:
        """Memory-map the transducer file. All workers on an executor share the mapped pages."""
        return np.asarray(np.memmap(SparkFiles.get(self.file_name), CELL_DTYPE, "r"))


def word_counts(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count the occurrences of each normalised word in the ``text`` column, returning ``word, n``."""

    def count_words(texts: pa.StringArray) -> list[pa.Array]:
        return pc.value_counts(vocabulary.words(texts).values).flatten()

    partial_counts_df = map_slices(
        repartition_if_small(docs_df.select("text")),
        [clean_utf8("text")],
        "word string, n long",
        count_words,
    )
    return partial_counts_df.groupBy("word").agg(F.sum("n").alias("n"))


def compile_lexicon(
    docs_df: DataFrame, vocabulary: Vocabulary, n_words: int = 65_536
) -> Lexicon:
    """Compile the ``n_words`` most frequent words and their token ids into a lexicon, breaking ties alphabetically.

    The size only trades memory for speed: words outside the lexicon are BPE-merged on the fly and get the same ids.
    """
    short_words_df = word_counts(docs_df, vocabulary).filter(
        F.octet_length("word") <= SHORT_WORD_BYTES
    )
    top_words = (
        short_words_df.orderBy(F.desc("n"), "word")
        .limit(n_words)
        .toArrow()["word"]
        .combine_chunks()
    )
    transducer = compile_transducer(
        zip(top_words.to_pylist(), vocabulary.encode_words(top_words).to_pylist())
    )
    path = new_scratch_path(docs_df.sparkSession, "lexicon")
    filesystem.write_bytes(docs_df.sparkSession, path, transducer.tobytes())
    docs_df.sparkSession.sparkContext.addFile(
        filesystem.qualify_path(docs_df.sparkSession, path)
    )
    return Lexicon(path.rpartition("/")[2])


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, lexicon: Lexicon | None = None
) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column. Special tokens in the text are recognised, but none are added."""

    def encode_batch(texts: pa.StringArray) -> list[pa.Array]:
        return [_pack_ids(vocabulary.encode(texts, lexicon and lexicon.mapped()))]

    return with_computed_columns(
        repartition_if_small(docs_df),
        [clean_utf8("text")],
        "token_ids binary",
        encode_batch,
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` to space-separated tokens in ``decoded``, keeping special tokens and skipping unknown ids."""

    def decode_batch(packed_ids: pa.BinaryArray) -> list[pa.Array]:
        data, offsets = get_utf8_buffers(packed_ids)
        if (offsets % ID_TYPE.itemsize).any():
            raise ValueError("token_ids must hold whole 32-bit integers.")
        return [
            vocabulary.decode(
                to_list_array(
                    data.copy().view(ID_TYPE), np.diff(offsets) // ID_TYPE.itemsize
                )
            )
        ]

    return with_computed_columns(
        df, [F.coalesce("token_ids", F.lit(b""))], "decoded string", decode_batch
    )


def round_trip(
    docs_df: DataFrame, vocabulary: Vocabulary, lexicon: Lexicon | None = None
) -> DataFrame:
    """Encode and then decode each text in a single Python worker, to show the input a model will receive."""

    def round_trip_batch(texts: pa.StringArray) -> list[pa.Array]:
        token_ids = vocabulary.encode(texts, lexicon and lexicon.mapped())
        return [_pack_ids(token_ids), vocabulary.decode(token_ids)]

    return with_computed_columns(
        repartition_if_small(docs_df),
        [clean_utf8("text")],
        "token_ids binary, decoded string",
        round_trip_batch,
    )


def _pack_ids(token_ids: pa.ListArray) -> pa.BinaryArray:
    offsets = pc.multiply_checked(
        token_ids.offsets, pa.scalar(ID_TYPE.itemsize, pa.int32())
    ).to_numpy()
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(token_ids.values.to_numpy().astype(ID_TYPE)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(token_ids), buffers)
