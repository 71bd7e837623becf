"""Batch-encode texts to token IDs using a ``tokenizers`` JSON definition."""

import json
import os
from array import array
from functools import partial

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillhouse.llm.words import (
    to_binary_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
    slice_by_bytes,
)

# Bytes that can start UTF-8 whitespace: ASCII space and control bytes, plus four lead bytes.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
# Limit the input per call, since the tokenizer uses about 100x the input size in memory.
_CALL_BYTES = 64 << 10
# Cache token IDs across batches for the first distinct words seen, which include the frequent ones.
_REMEMBERED_BYTES = 4 << 20


class Encoder:
    """Batch encoder matching ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))
        self._words = self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the offsets that delimit each text."""
        return (
            self._encode(texts)
            if self._token_bytes is None
            else self._encode_by_word(texts)
        )

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Default to a single thread, since Spark allocates one core to the task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids, offsets = array("I"), [0]
        for chunk in slice_by_bytes(texts, _CALL_BYTES):
            for encoding in encode(texts[chunk].to_pylist()):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        return np.asarray(ids, "<u4"), np.array(offsets)

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each distinct word once. Byte-level tokens never cross a word boundary."""
        data, text_offsets = get_bytes_and_offsets(texts)
        is_start = _word_starts(data)
        is_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_start)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        id_bytes, byte_offsets = get_bytes_and_offsets(
            self._ids_of(words.dictionary).take(words.indices)
        )
        ids = id_bytes.view("<u4")
        return (
            ids,
            byte_offsets[np.searchsorted(word_offsets, text_offsets)] // ids.itemsize,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's token IDs as one binary value, encoding only cache misses."""
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        word_bytes, offsets = get_bytes_and_offsets(
            dict_array.dictionary[len(self._words) :]
        )

        # Encode uncached words as contiguous text, splitting only before words with no leading
        # space. Recover each word's token offset from the token byte lengths.
        can_concat = _word_starts(word_bytes)[offsets[:-1]] & (np.diff(offsets) > 1)
        split_offsets = np.union1d(offsets[:-1][~can_concat], offsets[[0, -1]])
        ids, _ = self._encode(
            to_binary_array(word_bytes, split_offsets).cast(pa.string())
        )
        id_offsets = np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        all_ids = pa.concat_arrays([self._word_ids, to_binary_array(ids, id_offsets)])
        result = all_ids.take(dict_array.indices[len(self._words) :])

        cache_size = (
            np.searchsorted(
                get_bytes_and_offsets(dict_array.dictionary)[1], _REMEMBERED_BYTES
            )
            - 1
        )
        self._words, self._word_ids = (
            dict_array.dictionary[:cache_size],
            all_ids[:cache_size],
        )
        return result


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces followed by non-whitespace, with an extra slot for the end offset."""
    is_start = np.zeros(len(data) + 1, bool)
    is_start[: max(len(data) - 1, 0)] = (data[:-1] == 0x20) & ~_MAY_START_SPACE[
        data[1:]
    ]
    return is_start


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return byte lengths by token ID for a plain byte-level BPE that splits words, else None."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    is_plain_bpe = (
        model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("continuing_subword_prefix", "end_of_word_suffix", "dropout"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            " " in t["content"] or t["lstrip"] or t["rstrip"] for t in added_tokens
        )
    )
    if not is_plain_bpe:
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])
