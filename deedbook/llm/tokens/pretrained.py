"""Batch text encoding with a pretrained tokenizer from the `tokenizers` library."""

import json
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from deedbook.llm import arrays
from deedbook.llm.tokens.fragments import FragmentCache, word_starts


class PretrainedTokenizer:
    """Encodes full texts without adding special tokens or recognizing them in the input."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.highest_id = max(self._tokenizer.get_vocab().values())
        self._cache = FragmentCache() if self._is_byte_level() else None

    @classmethod
    def from_file(cls, path: str | Path) -> "PretrainedTokenizer":
        return cls(Path(path).read_text(encoding="utf-8"))

    def __reduce__(self):
        return PretrainedTokenizer, (self._definition,)

    def _is_byte_level(self) -> bool:
        """Check for plain byte-level BPE, where fragments encode the same in and out of context."""
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
        return (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and model.get("type") == "BPE"
            and not any(map(model.get, unsupported_options))
            and sum(len(token) == 1 for token in model["vocab"]) == 256
            and all(token["special"] for token in config["added_tokens"])
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        lengths = np.zeros(self.highest_id + 1, np.int32)
        for token, token_id in self._tokenizer.get_vocab().items():
            lengths[token_id] = len(token)
        return lengths

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        # Encode one text at a time, because batch encoding would start a thread per CPU core.
        encode = self._tokenizer.encode
        id_lists = [
            encode(text, add_special_tokens=False).ids for text in texts.to_numpy(False)
        ]
        ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
        return arrays.to_list_array(
            arrays.lengths_to_offsets(list(map(len, id_lists))), ids
        )

    def _encode_fragments(self, fragments: pa.Array) -> pa.ListArray:
        """Encode space-prefixed words in chunks, then split the IDs per fragment by byte length."""
        offsets, data = arrays.utf8_bytes(fragments)
        is_continuation = word_starts(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        is_continuation[::256] = False
        chunks = arrays.to_string_array(
            offsets[np.append(~is_continuation, True)], data
        )
        ids = self._encode_whole(chunks).values.to_numpy()
        id_offsets = np.searchsorted(
            arrays.lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return arrays.to_list_array(id_offsets, ids)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._cache is None:
            return self._encode_whole(texts)
        return self._cache.encode(texts, self._encode_fragments)
