"""A byte-level BPE tokenizer with end-of-word suffixes, loaded from ``tokenizer.json`` and applied to Arrow arrays."""

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from foreglass.llm.batches import get_utf8_buffers, to_list_array
from foreglass.llm.merges import MergeTable
from foreglass.llm.transducer import transduce

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Latin, Cyrillic and common punctuation: always in NFC, and classified the same by every current Unicode version.
_NFC_STABLE_CHARACTERS = r"\x{0}-\x{2FF}\x{400}-\x{482}\x{2010}-\x{2027}"


class Vocabulary:
    """A tokenizer that lowercases text, drops whitespace and marks each word's last token.

    ``path`` is a file on the submitting machine, by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.
    Other tokenizer types raise ``ValueError``.
    """

    def __init__(self, path: str | None = None):
        spec = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
            ).read_bytes()
        )
        suffix = spec["model"].get("end_of_word_suffix")
        ids = spec["model"]["vocab"]
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        normalizers = (spec["normalizer"] or {}).get("normalizers")
        if (
            not suffix
            or normalizers != _NORMALIZERS
            or [step["type"] for step in steps] != ["Split", "ByteLevel"]
        ):
            raise ValueError(
                "Expected byte-level BPE that lower-cases, drops white space and marks word ends."
            )

        alphabet = _bytes_to_unicode()
        self._inner_ids = np.array([ids[char] for char in alphabet], np.int32)
        self._last_ids = np.array([ids[char + suffix] for char in alphabet], np.int32)
        self._merges = MergeTable(
            np.array([(ids[a], ids[b], ids[a + b]) for a, b in spec["model"]["merges"]])
        )
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._special_pattern = (
            "|".join(map(regex.escape, sorted(self._special, key=len, reverse=True)))
            or r"\b\B"
        )
        id_to_token = {i: token for token, i in (ids | self._special).items()}
        self._tokens = pa.array(
            [id_to_token.get(i) for i in range(max(id_to_token) + 2)], pa.string()
        )
        self._word_pattern = regex.compile(steps[0]["pattern"]["Regex"] + r"|\n")
        empty_vocab_spec = spec | {
            "added_tokens": [],
            "model": spec["model"] | {"vocab": {}, "merges": []},
        }
        hf_tokenizer = Tokenizer.from_str(json.dumps(empty_vocab_spec))
        self._normalizer = hf_tokenizer.normalizer
        self._splitter = hf_tokenizer.pre_tokenizer[0]

    def words(self, texts: pa.StringArray) -> pa.ListArray:
        """Pre-tokenize each text into normalised words, the units within which BPE merges apply."""
        return _flat_map_memoised(pc.ascii_split_whitespace(texts), self._split)

    def encode(
        self, texts: pa.StringArray, lexicon: np.ndarray | None = None
    ) -> pa.ListArray:
        """Encode each text as token ids. A compiled lexicon speeds this up without changing the result."""

        def encode_chunks(chunks: pa.StringArray) -> pa.ListArray:
            return _flat_map_memoised(
                self._split(chunks), lambda words: self.encode_words(words, lexicon)
            )

        return _flat_map_memoised(pc.ascii_split_whitespace(texts), encode_chunks)

    def encode_words(
        self, words: pa.StringArray, lexicon: np.ndarray | None = None
    ) -> pa.ListArray:
        """Encode normalised words as token ids by lexicon lookup, falling back to BPE merges."""
        if lexicon is not None:
            in_lexicon, ids = transduce(lexicon, words)
            return _merge_by_mask(
                in_lexicon, ids, self.encode_words(words.filter(~in_lexicon))
            )
        is_special = pc.is_in(words, pa.array(self._special, pa.string())).to_numpy(
            zero_copy_only=False
        )
        special_ids = [
            [self._special[word]] for word in words.filter(is_special).to_pylist()
        ]
        data, offsets = get_utf8_buffers(words.filter(~is_special))
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._last_ids[data[offsets[1:] - 1]]
        return _merge_by_mask(
            is_special,
            pa.array(special_ids, pa.list_(pa.int32())),
            self._merges.merge(symbols, offsets),
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each id list to its raw vocabulary tokens, joined by spaces. Unknown ids are skipped."""
        tokens = self._tokens.take(
            np.minimum(ids.flatten().to_numpy(), len(self._tokens) - 1)
        )
        row_indices = np.repeat(np.arange(len(ids)), ids.value_lengths().to_numpy())
        lengths = np.bincount(
            row_indices[tokens.is_valid().to_numpy(zero_copy_only=False)],
            minlength=len(ids),
        )
        return pc.binary_join(to_list_array(tokens.drop_null(), lengths), " ")

    def _split(self, chunks: pa.StringArray) -> pa.ListArray:
        """Split chunks that contain no ASCII whitespace into words.

        Most take the fast path, a single regex pass. Chunks with rarer characters fall back to the tokenizer's
        own normaliser and pre-tokenizer, because their result depends on its Unicode tables.
        """
        needs_fallback = pc.match_substring_regex(
            chunks, f"[^{_NFC_STABLE_CHARACTERS}]|{self._special_pattern}"
        )
        needs_fallback = needs_fallback.to_numpy(zero_copy_only=False)
        fallback_words = [
            self._split_unusual(chunk)
            for chunk in chunks.filter(needs_fallback).to_pylist()
        ]

        data, offsets = get_utf8_buffers(chunks.filter(~needs_fallback))
        delimited_text = np.insert(data, offsets[1:], ord("\n")).tobytes().decode()
        matches = pa.array(
            self._word_pattern.findall(delimited_text.lower()), pa.string()
        )
        is_end = pc.equal(matches, "\n").to_numpy(zero_copy_only=False)
        fast_path_words = to_list_array(
            matches.filter(~is_end), np.diff(np.flatnonzero(is_end), prepend=-1) - 1
        )
        return _merge_by_mask(
            needs_fallback,
            pa.array(fallback_words, fast_path_words.type),
            fast_path_words,
        )

    def _split_unusual(self, chunk: str) -> list[str]:
        words = []
        for part in regex.split(f"({self._special_pattern})", chunk):
            if part in self._special:
                words.append(part)
            else:
                words += [
                    word
                    for word, _ in self._splitter.pre_tokenize_str(
                        self._normalizer.normalize_str(part)
                    )
                ]
        return words


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its byte-level BPE character: itself if visible, else the next code point from U+0100."""
    unused_code_points = iter(range(0x100, 0x200))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(unused_code_points)
        )
        for byte in range(256)
    ]


def _flat_map_memoised(
    lists: pa.ListArray, expand: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Flat-map ``expand`` over each list, expanding each distinct item only once."""
    items = lists.values.dictionary_encode()
    expanded = expand(items.dictionary).take(items.indices)
    return pa.ListArray.from_arrays(
        expanded.offsets.take(lists.offsets), expanded.values
    )


def _merge_by_mask(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    positions = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(positions)
