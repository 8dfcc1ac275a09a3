"""Encode texts as token ids on executors using the ``tokenizers`` library."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyweir.llm.batches import expand_ranges, lengths_to_offsets

FRAGMENTS_PER_STRING = 64
STRINGS_PER_CALL = 256
PUNCTUATION_CHARS = ".,!?;:*#$%&"
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
IS_NON_SPACE_LEAD_BYTE = np.array(
    [byte > 0x20 and byte not in WHITESPACE_LEAD_BYTES for byte in range(256)]
)


class Encoder:
    """Produces exactly the same ids as the wrapped tokenizer, without adding special tokens.

    Byte-level BPE never merges across the space before a word, or from a letter into punctuation.
    Texts are split at those boundaries and each distinct fragment is encoded only once, which is
    several times faster. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_are_safe = _is_plain_byte_level(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        # In a byte-level vocabulary, each character represents one byte.
        self._token_bytes = np.zeros(self.vocabulary_size, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def encode(
        self, chunks: Iterable[list[bytes]]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated token ids and per-text token counts for each chunk of texts."""
        if not self._cuts_are_safe:
            yield from map(self._encode_whole, chunks)
            return
        fragments, text_offsets_by_chunk = zip(*map(_split_fragments, chunks))
        chunk_offsets = lengths_to_offsets([len(chunk) for chunk in fragments])
        dict_array = pa.chunked_array(fragments).unify_dictionaries().combine_chunks()
        del fragments
        ids, token_offsets = self._encode_fragments(dict_array.dictionary)
        token_counts = np.diff(token_offsets)
        fragment_ids = dict_array.indices.to_numpy()
        for (start, stop), text_offsets in zip(
            pairwise(chunk_offsets), text_offsets_by_chunk
        ):
            lengths = token_counts[fragment_ids[start:stop]]
            positions = expand_ranges(token_offsets[fragment_ids[start:stop]], lengths)
            yield ids[positions], np.diff(lengths_to_offsets(lengths)[text_offsets])

    def _encode_whole(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [np.empty(0, np.uint32)], []
        for start in range(0, len(texts), STRINGS_PER_CALL):
            strings = [
                text.decode() for text in texts[start : start + STRINGS_PER_CALL]
            ]
            encoded = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encoded]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            counts += map(len, id_lists)
        return np.concatenate(ids), np.array(counts, np.int64)

    def _encode_fragments(
        self, fragments: pa.LargeBinaryArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all fragments and each fragment's token offsets.

        Where safe, a space-prefixed fragment is encoded in the same string as the previous one.
        """
        if not len(fragments):
            return np.empty(0, np.uint32), np.zeros(1, np.int64)
        _, offsets, data = fragments.buffers()
        offsets, data = (
            np.frombuffer(offsets, np.int64, len(fragments) + 1),
            data.to_pybytes(),
        )
        byte_values = np.frombuffer(data + b" ", np.uint8)
        starts = offsets[:-1]
        can_concat = (byte_values[starts] == 0x20) & IS_NON_SPACE_LEAD_BYTE[
            byte_values[starts + 1]
        ]
        can_concat &= np.diff(offsets) > 1
        can_concat[::FRAGMENTS_PER_STRING] = False
        string_offsets = [*starts[~can_concat].tolist(), offsets[-1]]
        ids, _ = self._encode_whole([data[a:b] for a, b in pairwise(string_offsets)])
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)


def _split_fragments(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into dictionary-encoded fragments.

    Also returns the index of each text's first fragment, followed by the total fragment count.
    """
    data = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    byte_values = np.frombuffer(b" " + data + b"  ", np.uint8)
    prev_byte = byte_values[:-2]
    curr_byte = byte_values[1:-1]
    next_byte = byte_values[2:]
    is_split = (curr_byte == 0x20) & IS_NON_SPACE_LEAD_BYTE.take(next_byte)
    is_split[offsets[1:] - 1] = False
    follows_letter = (prev_byte | 0x20) - np.uint8(ord("a")) < 26
    is_split |= follows_letter & np.logical_or.reduce(
        [curr_byte == char for char in PUNCTUATION_CHARS.encode()]
    )
    is_split[offsets] = True
    split_offsets = np.flatnonzero(is_split)
    buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(data)]
    fragments = pa.Array.from_buffers(
        pa.large_binary(), len(split_offsets) - 1, buffers
    )
    return fragments.dictionary_encode(), np.searchsorted(split_offsets, offsets)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsafe_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )

    def is_split_safe(token: dict) -> bool:
        has_flags = token["lstrip"] or token["rstrip"] or token["single_word"]
        return (
            token["content"].isascii()
            and not has_flags
            and not {" ", *PUNCTUATION_CHARS} & {*token["content"]}
        )

    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(map(model.get, unsafe_options))
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(map(is_split_safe, config.get("added_tokens", ())))
    )
