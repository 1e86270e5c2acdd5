"""Token ids of whole texts from a ``tokenizers`` file whose tokens never
cross white space and end every word with a word-end token."""

from __future__ import annotations

import os
import re
import unicodedata
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

WORD_END = "</w>"
#: What the tokenizer's own pre-tokenizer keeps of a lower-cased text.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: The same words in a lower-cased ASCII text, for the faster standard module.
ASCII_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\x09-\x0d\x20a-z0-9]+"
CHUNK_END = "\n"
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
#: The letter that stands for each byte in the model's tokens; the space stays, as it parts words.
BYTE_LETTERS = np.arange(256, dtype="<u2")
BYTE_LETTERS[[b for b in range(256) if b not in _PRINTED]] = 0x100 + np.arange(256 - len(_PRINTED))
BYTE_LETTERS[0x20] = 0x20


class IdTable:
    """Token ids by key.  The ids of all keys stand in one array, so those of
    many keys are found and joined at once."""

    def __init__(self):
        self.rows: dict = {}
        self.ids, self.begins, self.sizes = np.zeros(0, "<u4"), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self.rows)

    def find(self, keys: list) -> np.ndarray:
        """The row of each key, -1 for one that is not there."""
        return np.fromiter(map(self.rows.get, keys, repeat(-1)), np.int64, len(keys))

    def add(self, keys: list, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The rows given to new, distinct ``keys``; the ids of each end before its place in ``ends``."""
        begins, rows = np.concatenate([[0], ends[:-1]]), len(self.rows) + np.arange(len(keys))
        self.rows.update(zip(keys, rows.tolist()))
        self.begins = np.concatenate([self.begins, begins + len(self.ids)])
        self.sizes = np.concatenate([self.sizes, ends - begins])
        self.ids = np.concatenate([self.ids, ids])
        return rows

    def join(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``rows`` one behind the other, and where each row's end."""
        sizes = self.sizes[rows]
        ends = np.cumsum(sizes)
        at = np.repeat(self.begins[rows] - ends + sizes, sizes)
        at += np.arange(len(at))
        return self.ids[at], ends


class WordTokenizer:
    """Encodes each distinct word once.

    Words repeat, so the ids of up to ``limit`` words and half as many
    white-space separated chunks are remembered; then the memory starts
    afresh.  ``forget`` frees it when a job is over.
    """

    def __init__(self, path: str, limit: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        # The same model for words that are already normalised, apart and spelt in byte letters.
        self.apart = Tokenizer.from_file(path)
        self.apart.normalizer = normalizers.Sequence([])
        self.apart.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocab = self.tokenizer.get_vocab()
        self.word_end = np.zeros(max(vocab.values()) + 1, bool)
        self.word_end[[i for token, i in vocab.items() if token.endswith(WORD_END)]] = True
        self.pattern = regex.compile(f"{WORD_PATTERN}|{CHUNK_END}")
        self.ascii_pattern = re.compile(f"{ASCII_PATTERN}|{CHUNK_END}")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.limit = limit
        self.forget()

    def _split(self, chunks: list[bytes]) -> list[str]:
        """The words of all chunks, a line break behind each chunk."""
        text = (b"\n".join(chunks) + b"\n").decode()
        if text.isascii():
            return self.ascii_pattern.findall(text.lower())
        text = unicodedata.normalize("NFC", text)
        # The tokenizer lowers letter by letter, which differs for a final sigma.
        text = "".join(map(str.lower, text)) if "\u03a3" in text else text.lower()
        return self.pattern.findall(text)

    def _learn_words(self, words: list[str]) -> None:
        ids, ends, total = [], [], 0
        for start in range(0, len(words), 100):
            group = words[start:start + 100]
            spelt = " ".join(group)
            if not (spelt.isascii() and spelt.isprintable()):
                spelt = BYTE_LETTERS[np.frombuffer(spelt.encode(), np.uint8)].tobytes().decode("utf-16-le")
            found = np.asarray(self.apart.encode_batch_fast([spelt], add_special_tokens=False)[0].ids, "<u4")
            stops = np.flatnonzero(self.word_end[found]) + 1
            if len(stops) != len(group):
                alone = [self.tokenizer.encode(word, add_special_tokens=False).ids for word in group]
                found, stops = np.asarray(list(chain(*alone)), "<u4"), np.cumsum([len(a) for a in alone])
            ids.append(found)
            ends.append(stops + total)
            total += len(found)
        if words:
            self.words.add(words, np.concatenate(ids), np.concatenate(ends))

    def _learn(self, chunks: list[bytes]) -> np.ndarray:
        """The rows given to new, distinct ``chunks``."""
        if len(self.words) > self.limit:
            self.words = IdTable()
        if not self.words:
            self.words.add([CHUNK_END], np.zeros(0, "<u4"), np.zeros(1, np.int64))
        learned = np.zeros(len(chunks), np.int64)
        plain = np.fromiter(map(bytes.isascii, chunks), bool, len(chunks))
        for places in (np.flatnonzero(plain), np.flatnonzero(~plain)):
            if not len(places):
                continue
            part = [chunks[i] for i in places.tolist()]
            words = self._split(part)
            rows = self.words.find(words)
            missing = np.flatnonzero(rows < 0)
            new = [words[i] for i in missing.tolist()]
            self._learn_words(list(dict.fromkeys(new)))
            rows[missing] = self.words.find(new)
            ids, ends = self.words.join(rows)
            learned[places] = self.chunks.add(part, ids, ends[rows == self.words.rows[CHUNK_END]])
        return learned

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        if len(self.chunks) > self.limit // 2:
            self.chunks = IdTable()
        data = pa.array([text.encode("utf-8", "replace") for text in texts], pa.large_binary()).cast(pa.large_string())
        split = pc.ascii_split_whitespace(data)
        coded = split.flatten().cast(pa.large_binary()).dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        rows = self.chunks.find(distinct)
        missing = np.flatnonzero(rows < 0)
        rows[missing] = self._learn([distinct[i] for i in missing.tolist()])
        found, ends = self.chunks.join(rows[coded.indices.to_numpy()])
        stops = np.concatenate([[0], ends])[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return [self._with_special(text) if any(token in text for token in self.special) else found[i:j].tobytes()
                for text, i, j in zip(texts, stops[:-1].tolist(), stops[1:].tolist())]

    def forget(self) -> None:
        """Free the remembered words and chunks."""
        self.words, self.chunks = IdTable(), IdTable()

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]

    def _with_special(self, text: str) -> bytes:
        return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


_LOADED: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of ``path``, loaded once per Python process."""
    if path not in _LOADED:
        _LOADED[path] = WordTokenizer(path)
    return _LOADED[path]
