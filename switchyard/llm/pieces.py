"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

The automaton holds all pieces.  One pass over a text visits, at each
position, every piece that ends there, and relaxes the best score of that
position with the best score of the piece's start.  In a merge-trained model
two neighbouring pieces are only allowed if merging their joined text gives
these two pieces again, which leaves exactly the segmentation that the merges
make; in a unigram model every neighbour is allowed.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm.corpus import read

SPACE = "▁"
#: Documents whose ids are returned together, which bounds a worker's memory.
DOCS_AT_ONCE = 500


class PieceCodec:
    """Encoder and decoder for the pieces and scores of a model with byte
    fallback, a leading space mark and no normalisation."""

    def __init__(self, pieces: list[str], scores: list[float], kinds: str, merges: bool, limit: int = 400_000):
        """``kinds`` has a letter per piece: n(ormal), b(yte) or c(ontrol)."""
        self.pieces, self.scores, self.merges, self.limit = pieces, scores, merges, limit
        self.ids = {p: i for i, (p, k) in enumerate(zip(pieces, kinds)) if k == "n"}
        self.letters = {p for p in self.ids if len(p) == 1}
        self.bytes = {int(p[3:5], 16): i for i, (p, k) in enumerate(zip(pieces, kinds)) if k == "b"}
        self.raw = [bytes([int(p[3:5], 16)]) if k == "b" else b"" if k == "c" else p.replace(SPACE, " ").encode()
                    for p, k in zip(pieces, kinds)]
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        # One number stands for a pair of pieces, which takes less memory than a tuple.
        self.neighbours: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        crossing = any(SPACE in p.lstrip(SPACE) for p in self.ids)
        # A line break without a piece joins with nothing, so it also ends a word.
        end = "" if any("\n" in p for p in self.ids) else "\n"
        self.split = None if crossing else regex.compile(f"{SPACE}+[^{SPACE}{end}]*|[^{SPACE}{end}]+|\n")

    @classmethod
    def load(cls, path: str) -> PieceCodec:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        kinds = "".join("b" if model.is_byte(i) else "c" if model.is_control(i) or model.is_unknown(i) else "n" for i in ids)
        scores = [model.get_score(i) for i in ids]
        whole = all(float(s).is_integer() for s in scores)
        return cls([model.id_to_piece(i) for i in ids], scores, kinds, merges=whole)

    def merge(self, text: str) -> list[str]:
        """Join the best-scoring pair of neighbours, the leftmost of equals, as long as one is a piece."""
        parts = list(text)
        while True:
            best = max(((self.scores[i], -k) for k in range(len(parts) - 1)
                        if (i := self.ids.get(parts[k] + parts[k + 1])) is not None), default=None)
            if best is None:
                return parts
            k = -best[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def allowed(self, left: int, right: int) -> bool:
        """Whether merging the joined text of two pieces gives them again."""
        if len(self.neighbours) > 2 * self.limit:
            self.neighbours.clear()
        a, b = self.pieces[left], self.pieces[right]
        known = self.neighbours[left * len(self.pieces) + right] = self.merge(a + b) == [a, b]
        return known

    def best_path(self, text: str) -> list[int]:
        """Piece ids of the best segmentation of a text whose characters are all pieces."""
        score, start, last = [0.0] * (len(text) + 1), [0] * (len(text) + 1), [-1] * (len(text) + 1)
        scores, neighbours, merges, size = self.scores, self.neighbours, self.merges, len(self.pieces)
        for end, (length, piece) in self.automaton.iter(text):
            end += 1
            if merges and last[end] >= 0:
                continue  # Merges cut the text up to here in one way only.
            begin = end - length
            if begin:
                before = last[begin]
                if before < 0:
                    continue
                if merges:
                    fits = neighbours.get(before * size + piece)
                    if not (self.allowed(before, piece) if fits is None else fits):
                        continue
            total = score[begin] + scores[piece]
            if last[end] < 0 or total > score[end]:
                score[end], start[end], last[end] = total, begin, piece
        out, end = [], len(text)
        while end:
            out.append(last[end])
            end = start[end]
        return out[::-1]

    def word_pieces(self, word: str) -> list[int]:
        """Piece ids of a word; a character without a piece becomes its bytes and joins with nothing."""
        if self.letters.issuperset(word):
            return self.best_path(word)
        out, begin = [], 0
        for i, letter in enumerate(word):
            if letter not in self.letters:
                out += self.best_path(word[begin:i]) + [self.bytes[b] for b in letter.encode()]
                begin = i + 1
        return out + self.best_path(word[begin:])

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a whole text.  Pieces never continue into the next
        word, so words are encoded one by one and remembered."""
        if not text:
            return np.zeros(0, np.int32)
        marked = SPACE + text.encode("utf-8", "replace").decode().replace(" ", SPACE)
        words = self.split.findall(marked) if self.split else [marked]
        known = self.known
        if len(known) > self.limit:
            known.clear()
        out = []
        for word in words:
            ids = known.get(word)
            if ids is None:
                ids = np.array(self.word_pieces(word), np.int32).tobytes()
                if len(word) < 64:
                    known[word] = ids
            out.append(ids)
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids) -> str:
        """The text of piece ids, without the leading space that encoding adds."""
        raw = self.raw
        text = b"".join([raw[i] for i in ids]).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


_LOADED: dict[str, PieceCodec] = {}


def piece_codec(path: str) -> PieceCodec:
    """The codec of ``path``, loaded once per Python process."""
    if path not in _LOADED:
        _LOADED[path] = PieceCodec.load(path)
    return _LOADED[path]


def model_file(folder: str | None = None) -> str:
    """The piece model in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def with_pieces(docs: DataFrame, model: str) -> DataFrame:
    """``docs(doc_id, text)`` with the piece ids of each whole text.

    ``exact`` tells whether decoding the ids gives the text again, which holds
    for every text without the space mark itself.  A null text has null ids; an empty text has none.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = piece_codec(model)
        for batch in batches:
            for start in range(0, len(batch), DOCS_AT_ONCE):
                part = batch.iloc[start:start + DOCS_AT_ONCE]
                ids = [None if t is None else codec.encode(t) for t in part["text"]]
                exact = [None if t is None else codec.decode(i.tolist()) == t for t, i in zip(part["text"], ids)]
                yield pd.DataFrame({"doc_id": part["doc_id"].array, "ids": ids, "exact": pd.Series(exact, dtype="object")})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(encode, f"doc_id {kind}, ids array<int>, exact boolean")


def document_pieces(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Encode every whole document and decode it again."""
    coded = with_pieces(read(spark, root, "documents"), model or model_file())
    return coded.select("doc_id", F.coalesce(F.size("ids"), F.lit(0)).alias("n_pieces"), "ids", "exact")
