"""Ready-made tokenizers inside tasks: the bytes of their tokens, and encoding each distinct word once."""

import os
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# Byte-level vocabularies write these bytes as the same code point, and the others, in order, from U+0100 on.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# How SentencePiece writes a space.
SENTENCEPIECE_SPACE = "▁"
# The first UTF-8 bytes of characters that cannot be white space.
WORD_START_PATTERN = rb"[\x21-\x7e\xc3-\xe0\xe4-\xf4]"
WORDS_PER_CALL = 8192


@dataclass(frozen=True)
class Encoder:
    """A loaded tokenizer: the bytes that each id ``spells``, and a function over texts that start with a space."""

    spells: pa.Array
    encode: Callable[[list[str]], list[list[int]]]

    @property
    def joins_words(self) -> bool:
        """Whether any token could reach across the space in front of a word."""
        across = re.compile(rb"[^ ] (?:%s|\Z)" % WORD_START_PATTERN)
        return any(map(across.search, self.spells.to_pylist()))

    def token_ids(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Each word's list of ids, and whether those spell exactly its bytes."""
        parts = [pa.array([], pa.list_(pa.int32()))]
        for start in range(0, len(words), WORDS_PER_CALL):
            texts = [
                word.decode(errors="replace")
                for word in words.slice(start, WORDS_PER_CALL).to_pylist()
            ]
            parts.append(pa.array(self.encode(texts), parts[0].type))
        ids = pa.concat_arrays(parts)
        spelled = pc.binary_join(
            pa.ListArray.from_arrays(ids.offsets, self.spells.take(ids.values)), b""
        )
        return ids, pc.equal(spelled, words).to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class TokenizerFile:
    """A byte-level BPE ``.json`` or a SentencePiece ``.model``. It travels with the tasks that use it."""

    suffix: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        if Path(path).suffix not in (".json", ".model"):
            raise ValueError(
                f"{path} is neither a byte-level .json nor a SentencePiece .model file"
            )
        return cls(Path(path).suffix, Path(path).read_bytes())

    def load(self) -> Encoder:
        """An encoder that adds no special tokens and reads their strings as plain text."""
        return (
            _load_byte_level_encoder(self.content)
            if self.suffix == ".json"
            else _load_sentencepiece_encoder(self.content)
        )


def _load_byte_level_encoder(content: bytes) -> Encoder:
    # A task has one core, but the library would start a thread on every core of the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    moved = dict(enumerate(sorted(set(range(256)).difference(PRINTABLE_BYTES)), 0x100))
    entries = [
        tokenizer.id_to_token(token) or ""
        for token in range(tokenizer.get_vocab_size())
    ]
    spells = [entry.translate(moved).encode("latin-1", "replace") for entry in entries]

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return Encoder(pa.array(spells), encode)


def _load_sentencepiece_encoder(content: bytes) -> Encoder:
    model = SentencePieceProcessor(model_proto=content)
    spells = [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token)
            else piece.replace(SENTENCEPIECE_SPACE, " ").encode()
        )
        for token, piece in enumerate(map(model.id_to_piece, range(len(model))))
    ]
    own_spaces = int(spells[model.encode("a")[0]].startswith(b" "))

    def encode(texts: list[str]) -> list[list[int]]:
        return model.encode([text[own_spaces:] for text in texts], num_threads=1)

    return Encoder(pa.array(spells), encode)


def dictionary_encode_words(
    texts: Iterable[pa.Array], keep_whole: bool
) -> tuple[pa.Array, list[pa.Array]]:
    """The distinct words in arrays of texts, and each text as a list of their numbers.

    A text is empty or starts with a space. A word runs from a lone space in front of a ``WORD_START`` up to
    the next one. Unless a vocabulary ``joins_words``, a text's tokens are those of its words; where one
    does, texts are ``keep_whole``.
    """
    starts_word = np.array(
        [
            not keep_whole and bool(re.match(WORD_START_PATTERN, bytes([value])))
            for value in range(256)
        ]
    )
    words, first_words = [], []
    for some in texts:
        _, offsets, content = some.buffers()
        bounds = np.frombuffer(offsets, np.int32)[some.offset :][: len(some) + 1]
        data = np.frombuffer(content, np.uint8)[bounds[0] : bounds[-1]]
        is_start = np.zeros(len(data) + 1, bool)
        is_space = data == ord(" ")
        is_start[1:-2] = is_space[1:-1] & ~is_space[:-2] & starts_word[data[2:]]
        is_start[bounds - bounds[0]] = True
        starts = np.flatnonzero(is_start).astype(np.int32) + bounds[0]
        words.append(
            pa.Array.from_buffers(
                pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), content]
            )
        )
        first_words.append(np.searchsorted(starts, bounds).astype(np.int32))
    # The system's allocator hands the hash table back at once, which Arrow's own would keep.
    numbered = pc.dictionary_encode(
        pa.chunked_array(words), memory_pool=pa.system_memory_pool()
    ).chunks
    distinct = numbered[0].dictionary if numbered else words[0]
    numbers = (chunk.indices for chunk in numbered)
    no_words = pa.array([], pa.int32())
    return distinct, [
        pa.ListArray.from_arrays(own, next(numbers) if own[-1] else no_words)
        for own in first_words
    ]
