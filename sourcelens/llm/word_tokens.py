"""Token ids of whole texts, encoded word by word.

None of the tokenizers used here joins anything across ASCII white space, so a
text's ids are its words' ids in a row. Texts repeat their words, so each Python
worker encodes a word once and keeps its ids. When they take too much memory, the words met least go.
Words are found and numbered a chunk of texts at a time, without a Python object for each.
"""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

# The memory of all words kept by a worker, and what a word takes beside its text and ids.
TABLE_BYTES = 56 << 20
WORD_BYTES = 150
CHUNK_BYTES = 2_000_000


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file from ``folder``, by default the one that TOKENIZER_DIR names.

    Read where the job is planned and sent along with it, so executors need no copy.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


SPACE, LETTER, DIGIT, MARK = 1, 2, 3, 4
# The kind of each byte. Bytes beyond ASCII have none, nor has the bar of special tokens such as <|endoftext|>.
KIND = np.array([
    SPACE if c in b" \t\n\v\f\r" else LETTER if chr(c).isalpha() else DIGIT if chr(c).isdigit() else MARK if chr(c).isprintable() and c != ord("|") else 0
    for c in range(128)
] + [0] * 128, np.uint8)


def _folded(text: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text in lower case, and where a word can be cut after a letter or digit.

    Only before another ASCII character, which cannot combine with the one before it.
    """
    this, after = kind[:-1], kind[1:]
    upper = np.append((this == LETTER) & (after > 0), False) & (text <= ord("Z"))
    cuts = np.append(False, ((this == LETTER) & (after > LETTER)) | ((this == DIGIT) & (after > SPACE)))
    return text + (upper * np.uint8(32)), cuts


class WordTokens:
    """Rows of token ids, one for each word seen; row 0 holds the end id.

    With ``fold``, words are lower-cased and cut between letters, digits and other
    marks, for tokenizers whose ids do not change by that. Half as many words then differ.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]], end_id: int = 0, fold: bool = False):
        self.encode, self.fold = encode, fold
        self.known: dict[bytes, int] = {}  # in the order of their rows
        self.flat = np.array([end_id], np.uint16)
        self.starts, self.sizes = np.zeros(1, np.int64), np.ones(1, np.int64)
        self.memory, self.met = np.zeros(1, np.int64), np.zeros(1, np.int64)

    def _forget(self) -> None:
        """Keep the words met in most chunks, up to half of the memory. Earlier meetings count half from now on."""
        by_use = np.argsort(-self.met[1:], kind="stable") + 1
        kept = by_use[np.cumsum(self.memory[by_use]) <= TABLE_BYTES // 2]
        stays = np.zeros(len(self.sizes), bool)
        stays[kept] = stays[0] = True
        rows = np.flatnonzero(stays)
        words = [w for w, stay in zip(self.known, stays[1:].tolist()) if stay]
        self.known = dict(zip(words, range(1, len(words) + 1)))
        self.flat = self.ids(rows)
        self.sizes, self.memory, self.met = self.sizes[rows], self.memory[rows], self.met[rows] // 2
        self.starts = np.cumsum(self.sizes) - self.sizes

    def _learn(self, new: list[bytes]) -> None:
        self.known.update(zip(new, range(len(self.sizes), len(self.sizes) + len(new))))
        ids = list(self.encode([w.decode("utf-8", "replace") for w in new]))
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.memory = np.concatenate([self.memory, WORD_BYTES + 2 * sizes + np.fromiter(map(len, new), np.int64, len(new))])
        self.met = np.concatenate([self.met, np.zeros(len(new), np.int64)])
        self.flat = np.concatenate([self.flat, np.fromiter(itertools.chain.from_iterable(ids), np.uint16, int(sizes.sum()))])

    def rows(self, texts: list[bytes]) -> list[np.ndarray]:
        """The row of every word of each text; good until the next call."""
        if self.memory.sum() > TABLE_BYTES:
            self._forget()
        text = np.frombuffer(b"".join(t + b"\n" for t in texts), np.uint8)
        kind = KIND[text]
        in_word = kind != SPACE
        first = in_word & np.append(True, ~in_word[:-1])
        if self.fold:
            text, cuts = _folded(text, kind)
            first |= cuts
        letters, offsets = text[in_word], np.flatnonzero(first[in_word]).astype(np.int32)
        buffers = [None, pa.py_buffer(np.append(offsets, np.int32(len(letters)))), pa.py_buffer(letters)]
        words = pa.Array.from_buffers(pa.binary(), len(offsets), buffers).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if new := [w for w in distinct if w not in self.known]:
            self._learn(new)
        own = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        self.met[own] += 1
        rows = own[words.indices.to_numpy()]
        ends = np.cumsum([len(t) + 1 for t in texts])
        return np.split(rows, np.searchsorted(np.flatnonzero(first), ends[:-1]))

    def ids(self, rows: np.ndarray) -> np.ndarray:
        """The token ids of these rows in a row."""
        sizes = self.sizes[rows]
        ends = np.cumsum(sizes)
        return self.flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[rows] - ends + sizes, sizes)]


def in_chunks(texts: Iterable[bytes | None]) -> Iterator[list[bytes]]:
    """The texts in order, a few megabytes at a time; null counts as empty."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text or b"")
        size += len(chunk[-1])
        if size > CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _bpe_words(model: bytes, end_id: int) -> WordTokens:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())

    def encode(words: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    fold = encode(["DON'T9x20.5%!"])[0] == sum(encode(["don", "'t", "9", "x", "2", "0", ".", "5", "%!"]), [])
    return WordTokens(encode, end_id, fold)


def _piece_words(model: bytes) -> tuple[WordTokens, np.ndarray]:
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    is_byte = np.array([pieces.is_byte(i) for i in range(pieces.get_piece_size())])
    return WordTokens(lambda words: pieces.encode(words, num_threads=1)), is_byte


@functools.lru_cache(maxsize=1)
def in_worker(make: Callable, *arguments):
    """``make(*arguments)``, kept in this Python worker until another table is asked for.

    Workers outlive their tasks, so one table at a time bounds their memory.
    """
    return make(*arguments)


def bpe_words(model: bytes, end_id: int) -> WordTokens:
    """Words by a ``tokenizers`` JSON file, without special tokens around them."""
    return in_worker(_bpe_words, model, end_id)


def piece_words(model: bytes) -> tuple[WordTokens, np.ndarray]:
    """Words by a SentencePiece model, and which of its ids stand for single bytes."""
    return in_worker(_piece_words, model)
