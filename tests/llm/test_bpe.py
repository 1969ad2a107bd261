import hashlib
import os
import pickle

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foreglass.llm import bpe, queries
from foreglass.llm.tables import read_corpus
from foreglass.llm.transducer import compile_transducer, transduce
from foreglass.llm.vocabulary import Vocabulary
from foreglass.runtime import create_local_df
from tests.llm.corpus import (
    documents,
    library_ids,
    library_tokenizer,
    generate_text,
    with_conflicting_columns,
)
from tests.support import records, rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x85\xa0\u2003",
    "It's WE'LL o'Clock ''s 12,345.6 a_b \x00\x1c",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext|>! <|endoftext",
    "e\u0301 ΟΔΟΣ İstanbul ẞ ﬁ ² 日本語のテキスト 😀👍🏽 한국어 \u1112\u1161\u11ab Привет",
    "a" * 1001
    + " "
    + "ab" * 33
    + " "
    + "!" * 64
    + " "
    + generate_text(1, 3000).replace(" ", ""),
]


def test_edge_case_token_ids_match_reference_tokenizer(vocabulary):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert pickle.loads(pickle.dumps(vocabulary)).encode(
        pa.array(texts)
    ).to_pylist() == list(map(library_ids, texts))


def test_fast_path_pretokenization_matches_reference_tokenizer(vocabulary):
    texts = [
        f"a{c}b {c}{c}1 !{c}'s"
        for c in map(chr, [*range(0x500), *range(0x2000, 0x2030)])
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(library_ids, texts)
    )


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text() | st.text("aeinst' .É", max_size=90), min_size=1, max_size=5))
def test_encode_and_decode_match_reference_tokenizer(vocabulary, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(library_ids, texts))
    assert vocabulary.decode(ids).to_pylist() == library_tokenizer().decode_batch(
        ids.to_pylist(), False
    )


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé\0", max_size=4), st.lists(st.integers(0, 3), max_size=3)
    )
)
def test_transducer_maps_known_words_and_rejects_unknown_words(entries):
    words = [*entries, "", "a", "ab", "abéab", "z"]
    accepted, ids = transduce(compile_transducer(entries.items()), pa.array(words))
    assert accepted.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == [entries[word] for word in words if word in entries]


def test_transducer_shares_suffixes_across_words_with_different_ids():
    stems = {"walk": 1, "talk": 2, "balk": 3}
    suffixes = {"ed": 7, "ing": 8}
    compiled = compile_transducer(
        (stem + suffix, (i, j))
        for stem, i in stems.items()
        for suffix, j in suffixes.items()
    )
    assert compiled[0] == len("wtb" + "alk" + "ed" + "ing") + 1


def test_lexicon_contains_most_frequent_words_and_preserves_encoding(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, "Frequent " * 50, "Frequent " * 50, "word " * 900_000]
    docs = with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    lexicon = bpe.compile_lexicon(docs, vocabulary, n_words=2)
    assert transduce(lexicon.mapped(), pa.array(["frequent", "word", "it"]))[
        0
    ].tolist() == [True, True, False]

    result = records(bpe.decode(bpe.encode(docs, vocabulary, lexicon), vocabulary))
    assert len(result) == len(texts)
    for row in result:
        ids = (
            library_ids("word") * 900_000
            if row["text"] == texts[-1]
            else library_ids(row["text"])
        )
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids
        assert (
            row["decoded"] == library_tokenizer().decode(ids, False)
            and row["a.b"] == "extra"
        )


def test_decode_skips_unknown_ids_and_treats_null_as_empty(spark, vocabulary):
    packed = create_local_df(
        spark,
        [(np.array([0, 2**32 - 1, 49407], "<u4").tobytes(),), (None,)],
        "token_ids binary",
    )
    assert rows(bpe.decode(packed, vocabulary), "decoded") == [
        ("",),
        ("! <|endoftext|>",),
    ]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_token_digests_match_reference_tokenizer(spark, tiny_dir):
    expected = []
    for doc_id, text in rows(
        read_corpus(spark, tiny_dir, "documents"), "doc_id", "text"
    ):
        ids = library_ids(text)
        payloads = (
            np.array(ids, "<u4").tobytes(),
            library_tokenizer().decode(ids, False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert rows(queries.token_digests(spark, tiny_dir)) == expected
