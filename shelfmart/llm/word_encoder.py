"""Batch encoding with the tokenizers library, deduplicating words so each is encoded only once."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfmart.llm.batches import iter_slices, gather_token_ids, rebatch_by_bytes

_TEXT_BYTES_PER_CALL = 256 << 10
_WORDS_PER_CALL = 512
_WORD_SEPARATOR = "\0"


class WordEncoder:
    """Wraps a tokenizer loaded from JSON, without padding, truncation or added special tokens.

    :meth:`by_word` is equivalent to :meth:`whole` if the tokenizer splits on and drops whitespace,
    splits between a letter and a following ``.,!?#$%&*``, and has no plain words as added tokens.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        normalizer = self._tokenizer.normalizer
        self._folds_case = (
            normalizer is not None and normalizer.normalize_str("A") == "a"
        )
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True

    def whole(self, texts: pa.Array) -> pa.ListArray:
        batches = rebatch_by_bytes(
            [pa.record_batch({"text": texts})], _TEXT_BYTES_PER_CALL
        )
        encoded = (self._ids(*batch["text"].to_pylist()) for batch in batches)
        return pa.concat_arrays(
            [pa.array(ids, pa.list_(pa.uint32())) for ids in encoded]
        )

    def by_word(self, texts: pa.Array) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(
            pc.replace_substring_regex(texts, "([A-Za-z])([.,!?#$%&*])", r"\1 \2")
        )
        words = word_lists.values.dictionary_encode()
        normalized = words.dictionary
        if self._folds_case:
            normalized = pc.if_else(
                pc.ascii_is_alpha(normalized), pc.ascii_lower(normalized), normalized
            )
        normalized = normalized.dictionary_encode()

        alpha_last_order = pc.sort_indices(pc.utf8_is_alpha(normalized.dictionary))
        batches = iter_slices(
            normalized.dictionary.take(alpha_last_order), _WORDS_PER_CALL
        )
        encoded_words = pa.concat_arrays([self._each(batch) for batch in batches])
        positions = np.argsort(alpha_last_order)[normalized.indices]
        return gather_token_ids(
            encoded_words.take(positions), words.indices, word_lists.offsets
        )

    def _ids(self, *texts: str) -> list[np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, np.uint32) for encoding in encodings]

    def _each(self, words: pa.Array) -> pa.ListArray:
        """Encode words as one string and split the ids per word; use :meth:`whole` if ambiguous.

        Splits on end-of-word tokens if every word has one, and on inserted separators otherwise.
        """
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        if self._ends_word.any() and pc.all(pc.utf8_is_alpha(words)).as_py():
            (ids,) = self._ids(" ".join(word_list))
            word_ends = np.flatnonzero(self._ends_word[ids])
            if len(word_ends) == len(words):
                return pa.ListArray.from_arrays(np.append(0, word_ends + 1), ids)

        separator_ids, ids = self._ids(
            _WORD_SEPARATOR, f" {_WORD_SEPARATOR} ".join([*word_list, ""])
        )
        word_ends = (
            np.flatnonzero(ids == separator_ids[0]) if len(separator_ids) == 1 else ()
        )
        if len(word_ends) != len(words):
            return self.whole(words)
        offsets = np.append(0, word_ends - np.arange(len(word_ends)))
        return pa.ListArray.from_arrays(offsets, np.delete(ids, word_ends))
