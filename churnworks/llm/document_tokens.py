"""Encode batches of texts as packed token ids with the ``tokenizers`` library."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

ID_TYPE = np.dtype("<u4")

# Word cache size limit; uses about 30 MB per task.
REMEMBERED_WORDS = 800_000

# Latin-1 letters, which need no normalisation beyond lowercasing, with optional trailing punctuation.
LETTERS_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
PLAIN_WORD_PATTERN = f"^(?P<letters>{LETTERS_PATTERN})(?P<marks>[[:punct:]]*)$"

# Synthetic text used to check that the word-by-word fast path matches the full tokenizer.
PROBE_TEXT = "It's  Élan, naïve\nTEXT!? 42. (ΟΔΟΣ) <|endoftext|>"


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    decoded = (
        text.decode(errors="replace") for text in texts.cast(pa.binary()).to_pylist()
    )
    encodings = (tokenizer.encode(text, add_special_tokens=False) for text in decoded)
    return pa.array(
        [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings],
        pa.binary(),
    )


class _WordEncoder:
    """Encoder that caches token ids per word. Plain words skip normalisation and splitting and go straight to BPE."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.merger = Tokenizer(tokenizer.model)
        self.merger.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.binary())
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocab = self.merger.get_vocab().items()
        self.word_ends = [
            token_id for token, token_id in vocab if suffix and token.endswith(suffix)
        ]
        if not suffix or self(pa.array([PROBE_TEXT])) != _encode_full_texts(
            tokenizer, pa.array([PROBE_TEXT])
        ):
            raise ValueError("This tokenizer cannot encode word by word")

    def __call__(self, texts: pa.Array) -> pa.Array:
        if len(self.words) > REMEMBERED_WORDS:
            # Evict the newest cache entries, since frequent words tend to be cached first.
            self.words, self.ids = (
                self.words[: REMEMBERED_WORDS // 2],
                self.ids[: REMEMBERED_WORDS // 2],
            )
        pa.default_memory_pool().release_unused()
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        matches = pc.extract_regex(words.dictionary, PLAIN_WORD_PATTERN)
        stems = pc.coalesce(
            pc.utf8_lower(pc.struct_field(matches, "letters")), words.dictionary
        )
        punctuation = pc.struct_field(matches, "marks").fill_null("")
        part_ids = self._look_up(pa.concat_arrays([stems, punctuation]))
        ids = pc.binary_join_element_wise(
            part_ids[: len(stems)], part_ids[len(stems) :], b""
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids.take(words.indices)), b""
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        cached_ids = self.ids.take(pc.index_in(words, self.words))
        new_words = words.filter(cached_ids.is_null()).unique()
        is_plain = pc.match_substring_regex(new_words, f"^{LETTERS_PATTERN}$")
        plain_words = new_words.filter(is_plain)
        other_words = new_words.filter(pc.invert(is_plain))
        new_words = pa.concat_arrays([plain_words, other_words])
        new_ids = pa.concat_arrays(
            [self._merge(plain_words), _encode_full_texts(self.tokenizer, other_words)]
        )
        self.words, self.ids = pa.concat_arrays(
            [self.words, new_words]
        ), pa.concat_arrays([self.ids, new_ids])
        return pc.coalesce(cached_ids, new_ids.take(pc.index_in(words, new_words)))

    def _merge(self, plain_words: pa.Array) -> pa.Array:
        batches = batched(plain_words.to_pylist(), 2_048)
        encodings = (
            self.merger.encode_batch_fast([batch], is_pretokenized=True)[0]
            for batch in batches
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        offsets = (
            ID_TYPE.itemsize
            * np.append(0, np.flatnonzero(np.isin(ids, self.word_ends)) + 1)
        ).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(plain_words),
            [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
        )


@dataclass(frozen=True)
class DocumentTokenizer:
    """A serialized tokenizer definition, shipped with each task, and the end-of-document token id.

    ``by_word`` produces the same ids several times faster. It requires a byte-level BPE tokenizer with an
    end-of-word suffix that lowercases text, drops whitespace and splits runs of letters from other characters.
    """

    definition: str
    end_id: int = 0
    by_word: bool = False

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int = 0, by_word: bool = False
    ) -> Self:
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)

    def encoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that encodes non-null texts as packed token ids, appending ``end_id`` to each."""
        # Each task has one core, so the library's thread pool would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        end_bytes = np.array(self.end_id, ID_TYPE).tobytes()
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = (
            _WordEncoder(tokenizer)
            if self.by_word
            else lambda texts: _encode_full_texts(tokenizer, texts)
        )
        return lambda texts: pc.binary_join_element_wise(encode(texts), end_bytes, b"")
