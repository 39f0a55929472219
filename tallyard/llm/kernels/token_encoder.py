"""Encode batches of texts as token ids."""

from __future__ import annotations

from itertools import chain
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from tallyard.llm.kernels.arrays import (
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
)
from tallyard.llm.kernels.words import NOT_SPACE, Words, build_byte_table, concat_texts

_SLOTS = 2**21
_BATCH_SIZE = 256
_WORD_BYTES, _WORD_TOKENS = 24, 7
# Uncached words are encoded in batches, with a rare single-token separator after each. A separator
# without spaces is faster, provided the tokenizer already splits on numerals.
_SEPARATORS = "½", " ^ "
_PROBE = " One,  two\tthree's\n\n4.5 \r\n\x0b\x0csíx ' s ?! 7 "
_LOWERCASE_LETTERS = ascii_lowercase + "".join(
    filter(str.islower, map(chr, range(0xDF, 0x100)))
)
_PLAIN_WORD = f"^[{_LOWERCASE_LETTERS}]+$"
_PLAIN_PROBE = [*_LOWERCASE_LETTERS, "the", "dont", "zzzzzz", _LOWERCASE_LETTERS * 5]

_PUNCTUATION = '.,;:!?)"*#$%&'
_IS_MARK = build_byte_table(f"[{_PUNCTUATION}]".encode())
_IS_CAPITAL = build_byte_table(b"[A-Z]")
_IS_LETTER = np.frombuffer(build_byte_table(b"[A-Za-z]"), bool)
_IS_SPACE = ~np.frombuffer(NOT_SPACE, bool)


class TokenEncoder:
    """Wraps a ``tokenizers`` tokenizer to encode without special tokens, padding or truncation."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array, eos_id: int) -> pa.ListArray:
        """Return each text's token ids followed by ``eos_id``. Nulls are treated as empty."""
        ids, offsets = self._encoded(texts.fill_null(""))
        return to_list_array(
            offsets + np.arange(len(offsets)), np.insert(ids, offsets[1:], eos_id)
        )

    def _encoded(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._one_by_one(texts.to_pylist())

    def _one_by_one(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # encode_batch_fast skips offset tracking, and a batch of one keeps it on this task's core.
        encode = self._tokenizer.encode_batch_fast
        id_lists = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        return np.fromiter(chain.from_iterable(id_lists), np.int32), lengths_to_offsets(
            [*map(len, id_lists)]
        )


class CachedWordEncoder(TokenEncoder):
    """Produces the same ids several times faster, for tokenizers that drop inter-word whitespace.

    The token ids of recent words are cached in a fixed-size table indexed by word hash.
    Each slot also stores its word's bytes, so a collision costs time but never changes an id.
    Further optimisations are enabled only if a probe shows that they leave the ids unchanged.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        words = _PROBE.split()
        if not np.array_equal(
            self._one_by_one([_PROBE])[0], self._one_by_one(words)[0]
        ):
            raise ValueError(
                "This tokenizer's ids depend on the white space between words."
            )
        self._any_words = _WordListEncoder(tokenizer, words)
        added = " ".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probe = [
            f"{_PROBE} {added} {added.title()} Word{'Word'.join(_PUNCTUATION)} WORD{_PUNCTUATION}"
        ]
        variants = probe, _normalize_texts(pa.array(probe)).to_pylist()
        self._simplifies = np.array_equal(
            *(self._one_by_one(texts)[0] for texts in variants)
        )
        self._id_type = np.min_scalar_type(max(tokenizer.get_vocab().values()))
        self._spellings = self._entries = self._plain_words = None

    def _encoded(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(
            _normalize_texts(texts) if self._simplifies else texts
        )
        dict_encoded = word_lists.flatten().dictionary_encode()
        id_buffer, starts, counts = self._looked_up(dict_encoded.dictionary)
        word_indices = dict_encoded.indices.to_numpy()
        counts = counts[word_indices]
        offsets = lengths_to_offsets(counts)[
            lengths_to_offsets(list_lengths(word_lists))
        ]
        return id_buffer[concat_ranges(starts[word_indices], counts)], offsets

    def _looked_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a token id buffer and each distinct word's start and count, updating the cache."""
        if self._entries is None:
            self._spellings = np.zeros((_SLOTS, _WORD_BYTES // 8), np.uint64)
            self._entries = np.zeros((_SLOTS, 1 + _WORD_TOKENS), self._id_type)
            self._plain_words = (
                _build_bpe_only_encoder(self._tokenizer) or self._any_words
            )
        slots, keys, fits = _cache_keys(words)
        entries = self._entries.take(slots, axis=0)
        starts = 1 + np.arange(len(words)) * entries.shape[1]
        counts = entries[:, 0].astype(int)

        misses = np.flatnonzero(
            ~fits | (self._spellings.take(slots, axis=0) != keys).any(axis=1)
        )
        is_plain = np.asarray(pc.match_substring_regex(words.take(misses), _PLAIN_WORD))
        plain, other = misses[is_plain], misses[~is_plain]
        plain_ids, counts[plain] = self._plain_words.together(
            words.take(plain).to_pylist()
        )
        other_ids, counts[other] = self._any_words.together(
            words.take(other).to_pylist()
        )
        misses = np.append(plain, other)
        ids = np.append(plain_ids, other_ids)
        starts[misses] = entries.size + lengths_to_offsets(counts[misses])[:-1]
        id_buffer = np.concatenate(
            [entries.ravel(), ids], dtype=np.int32, casting="unsafe"
        )

        misses = misses[fits[misses] & (counts[misses] <= _WORD_TOKENS)]
        slots, first = np.unique(slots[misses], return_index=True)
        misses = misses[first]
        self._spellings[slots] = keys[misses]
        self._entries[slots, 0] = counts[misses]
        self._entries[slots, 1:] = id_buffer.take(
            starts[misses, None] + range(_WORD_TOKENS), mode="clip"
        )
        return id_buffer, starts, counts


class _WordListEncoder(TokenEncoder):
    """Encodes words in batches, joined by a separator that preserves the ids of ``probe``."""

    def __init__(self, tokenizer: Tokenizer, probe: list[str]):
        super().__init__(tokenizer)
        ids = self._one_by_one(probe)[0]
        separators = [
            (text, sep_id)
            for text in _SEPARATORS
            for sep_id in self._one_by_one([text])[0][-1:]
        ]
        valid = [
            sep
            for sep in separators
            if np.array_equal(self._divided(probe, *sep)[0], ids)
        ]
        self._divider = next(iter(valid), None)

    def together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-word token counts.

        Falls back to encoding word by word if a word in the batch contains the separator.
        """
        results = [(np.zeros(0, np.int32), np.zeros(0, int))]
        for batch in (
            words[i : i + _BATCH_SIZE] for i in range(0, len(words), _BATCH_SIZE)
        ):
            ids, counts = (
                self._divided(batch, *self._divider) if self._divider else results[0]
            )
            if len(counts) != len(batch):
                ids, offsets = self._one_by_one(batch)
                counts = np.diff(offsets)
            results.append((ids, counts))
        return tuple(map(np.concatenate, zip(*results)))

    def _divided(
        self, words: list[str], separator: str, sep_id: int
    ) -> tuple[np.ndarray, ...]:
        ids = self._one_by_one([separator.join([*words, ""])])[0]
        return (
            ids[ids != sep_id],
            np.diff(np.flatnonzero(ids == sep_id), prepend=-1) - 1,
        )


def _build_bpe_only_encoder(tokenizer: Tokenizer) -> _WordListEncoder | None:
    """Build a BPE-only encoder, provided no earlier stage changes lowercase Latin words."""
    added = [
        token.content.strip() for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if not isinstance(tokenizer.model, BPE) or any(map(str.isalpha, added)):
        return None
    bpe_only = Tokenizer(tokenizer.model)
    byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
    bpe_only.pre_tokenizer = Sequence([WhitespaceSplit(), byte_level])
    probe = " ".join(_PLAIN_PROBE)
    ids_match = (
        bpe_only.encode(probe).ids
        == tokenizer.encode(probe, add_special_tokens=False).ids
    )
    return _WordListEncoder(bpe_only, _PLAIN_PROBE) if ids_match else None


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase initial capitals and split off trailing punctuation to reduce word cardinality."""
    data, starts = concat_texts(texts)
    chars = np.frombuffer(data, np.uint8).copy()
    capitals = np.flatnonzero(np.frombuffer(data.translate(_IS_CAPITAL), bool))
    chars[
        capitals[_IS_SPACE[chars[capitals - 1]] & _IS_LETTER[chars[capitals + 1]]]
    ] |= 0x20
    punctuation = np.flatnonzero(np.frombuffer(data.translate(_IS_MARK), bool))
    punctuation = punctuation[_IS_LETTER[chars[punctuation - 1]]]
    offsets = (starts + np.searchsorted(punctuation, starts)).astype(np.int32)
    buffers = map(pa.py_buffer, [offsets, np.insert(chars, punctuation, ord(" "))])
    return pa.StringArray.from_buffers(len(texts), *buffers)


def _cache_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's slot, key (newline-terminated byte prefix) and whether it fits the key."""
    lines = Words.whole_lines(words)
    lengths = lines.ends - lines.starts
    byte_offsets = np.minimum(np.arange(0, _WORD_BYTES, 8), lengths[:, None])
    keys = lines.packed(
        lines.starts[:, None] + byte_offsets, lengths[:, None] - byte_offsets
    )
    return (lines.hashes() % _SLOTS).view(np.int64), keys, lengths <= _WORD_BYTES
