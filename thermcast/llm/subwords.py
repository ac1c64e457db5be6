"""Published tokenizers inside a task, asked once for each distinct word and not for every text."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from thermcast.llm.arrays import concat_bytes, to_list_array, lengths_to_offsets

# A task forgets the words it has encoded once it holds this many bytes of them.
REMEMBERED_BYTES = 8 << 20

# The bytes that byte-level vocabularies spell as themselves. The others follow from U+0100 on.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Words are cut apart at a space that follows a visible ASCII character.
_WORD_BREAK = re.compile(rb"[!-~] ")


class TokenizerFile(NamedTuple):
    """A tokenizer's file, carried to the tasks so that executors need no copy of their own."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str | Path) -> TokenizerFile:
        """From a byte-level BPE ``.json`` file or a SentencePiece ``.model``."""
        path = Path(path)
        if path.suffix not in _TOKENIZERS_BY_SUFFIX:
            raise ValueError(
                f"a tokenizer file ends in one of {list(_TOKENIZERS_BY_SUFFIX)}, unlike {path.name}"
            )
        return cls(path.suffix, path.read_bytes())

    def open(self) -> Tokenizer:
        return _TOKENIZERS_BY_SUFFIX[self.suffix](self.content)


class Tokenizer(ABC):
    @abstractmethod
    def pieces(self) -> list[bytes]:
        """The bytes that each id stands for."""

    @abstractmethod
    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """The ids of texts that start with a space. No special token is added or recognised."""


class _ByteLevelTokenizer(Tokenizer):
    def __init__(self, content: bytes):
        self._model = tokenizers.Tokenizer.from_buffer(content)
        self._model.encode_special_tokens = True

    def pieces(self):
        hidden = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        unhide = dict(enumerate(hidden, start=0x100))
        entries = map(self._model.id_to_token, range(self._model.get_vocab_size()))
        return [
            entry.translate(unhide).encode("latin-1", "replace") for entry in entries
        ]

    def encode(self, texts):
        ids, lengths = [], []
        for some in batched(texts, 256):
            encoded = self._model.encode(
                some, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            lengths += np.bincount(encoded.word_ids, minlength=len(some)).tolist()
        return to_list_array(np.array(ids, np.int32), np.array(lengths, np.int32))


class _SentencePieceTokenizer(Tokenizer):
    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def pieces(self):
        entries = self._model.id_to_piece(list(range(len(self._model))))
        return [
            (
                bytes.fromhex(entry[3:5])
                if self._model.is_byte(number)
                else entry.replace("▁", " ").encode()
            )
            for number, entry in enumerate(entries)
        ]

    def encode(self, texts):
        # The model puts the leading space back itself.
        lists = self._model.encode([text[1:] for text in texts], num_threads=1)
        lengths = np.fromiter(map(len, lists), np.int32)
        return to_list_array(np.fromiter(chain.from_iterable(lists), np.int32), lengths)


_TOKENIZERS_BY_SUFFIX = {
    ".json": _ByteLevelTokenizer,
    ".model": _SentencePieceTokenizer,
}


class Encoder:
    """Encodes batches of texts with several tokenizers, remembering the words that it has seen.

    Encoding word by word gives the same ids as long as no token reaches across a word break.
    With a vocabulary in which one does, each text is a single word.
    """

    def __init__(self, files: Sequence[TokenizerFile]):
        self._tokenizers = [file.open() for file in files]
        pieces = [tokenizer.pieces() for tokenizer in self._tokenizers]
        self._by_word = not any(map(_WORD_BREAK.search, chain.from_iterable(pieces)))
        self._pieces = [pa.array(entries, pa.binary()) for entries in pieces]
        self._forget()

    def encode(self, texts: pa.Array) -> list[pa.ListArray]:
        """Each tokenizer's ids for a space and the text.

        There are none for a null or empty text, or if any tokenizer's do not spell it exactly.
        """
        words, first_words = self._words(texts)
        distinct = words.dictionary_encode()
        rows = self._rows_of(distinct.dictionary.to_pylist()).take(
            distinct.indices.to_numpy()
        )
        counts = np.diff(first_words)
        is_exact = (
            np.diff(lengths_to_offsets(self._is_exact.take(rows))[first_words])
            == counts
        )
        rows, first_words = rows[is_exact.repeat(counts)], lengths_to_offsets(
            counts * is_exact
        )
        by_word = [ids.take(rows) for ids in self._ids]
        return [
            pa.ListArray.from_arrays(w.offsets.take(first_words), w.values)
            for w in by_word
        ]

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All words with their leading spaces, and where each text's words begin and end."""
        texts = texts.cast(pa.string()).fill_null("")
        spaced = pc.binary_join_element_wise("", texts, " ")
        data, ends = concat_bytes(pc.if_else(pc.equal(texts, ""), "", spaced))
        octets = np.frombuffer(data, np.uint8)
        is_cut = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_cut[1:-1] = (
                (octets[1:] == 0x20) & (octets[:-1] > 0x20) & (octets[:-1] < 0x7F)
            )
        # A final space stays with its word, as no tokenizer can be asked for a space alone.
        is_cut[ends - 1] = False
        is_cut[ends] = True
        cuts = np.flatnonzero(is_cut)
        buffers = [None, pa.py_buffer(cuts), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, buffers)
        return words, cuts.searchsorted(ends)

    def _rows_of(self, words: list[str]) -> np.ndarray:
        if self._bytes > REMEMBERED_BYTES:
            self._forget()
        numbers, known = self._numbers, len(self._numbers)
        rows = np.array(
            [numbers.setdefault(word, len(numbers)) for word in words], np.int64
        )
        if new := [words[at] for at in np.flatnonzero(rows >= known)]:
            self._learn(new)
        return rows

    def _learn(self, words: list[str]) -> None:
        wanted = pa.array(words, pa.binary())
        is_exact = np.ones(len(words), bool)
        for side, (tokenizer, pieces) in enumerate(zip(self._tokenizers, self._pieces)):
            ids = tokenizer.encode(words)
            spelled = pa.ListArray.from_arrays(ids.offsets, pieces.take(ids.values))
            is_exact &= np.asarray(pc.equal(pc.binary_join(spelled, b""), wanted))
            self._ids[side] = pa.concat_arrays([self._ids[side], ids])
        self._is_exact = np.append(self._is_exact, is_exact)
        self._bytes += wanted.nbytes

    def _forget(self) -> None:
        self._numbers: dict[str, int] = {}
        self._ids = [pa.array([], pa.list_(pa.int32())) for _ in self._tokenizers]
        self._is_exact, self._bytes = np.empty(0, bool), 0
