"""Exact byte-pair pieces of a SentencePiece model, by longest matches with backtracking.

Merging pairs by score gives one sequence of pieces for a text, and that is
the only sequence in which every two neighbours stay apart when their joined
text is merged again. So the text is cut left to right at the longest pieces
that an Aho-Corasick automaton finds; a piece is taken only if it is
compatible with the one before it, and where nothing fits, the position is
marked as failed in a bit field and the last piece is shortened. Every position
fails at most once, so time grows with the text even without spaces in it.

Pieces hold the space mark only at their start, so no merge reaches from one
word into the next. Words are encoded on their own, and what was found for one
is kept for the next time it occurs. Each Python worker keeps its own store of
words, of bounded size; a word's ids are packed there.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.tables import release_memory
from cinelake.llm.words import chunks

MARK = "▁"  # stands for a space
KEPT_WORDS = 200_000
KEPT_CHARS = 40  # longer words are rare and are encoded each time
_SEGMENT = re.compile(f"{MARK}+[^{MARK}]*")
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")


class Pieces:
    """Encoder and decoder for one model file."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        reader = SentencePieceProcessor(model_file=model_file)
        self.end = reader.eos_id()
        self.score: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.bytes_of: list[bytes] = []
        self.byte_ids = [reader.unk_id()] * 256
        for i in range(reader.get_piece_size()):
            piece = reader.id_to_piece(i)
            if reader.is_byte(i):
                value = int(_BYTE.fullmatch(piece)[1], 16)
                self.byte_ids[value] = i
                self.bytes_of.append(bytes([value]))
            elif reader.is_control(i):
                self.bytes_of.append(b"")
            elif reader.is_unknown(i):
                self.bytes_of.append(" ⁇ ".encode())
            else:
                self.ids[piece], self.score[piece] = i, reader.get_score(i)
                self.bytes_of.append(piece.replace(MARK, " ").encode())
        if any(MARK in p.lstrip(MARK) for p in self.ids):
            raise ValueError("pieces with a space mark after other characters are not supported")
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.words: dict[str, bytes] = {}  # without the space mark before them
        self.older: dict[str, bytes] = {}
        self.widest = max(map(len, self.ids))
        self.fits = lru_cache(1 << 20)(self._fits)
        self.shorter = lru_cache(None)(self._shorter)  # one entry per piece at most

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by merging: the pair with the best score first, the leftmost among equals."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                s = self.score.get(parts[i] + parts[i + 1])
                if s is not None and (best is None or s > best):
                    best, at = s, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fits(self, left: str, right: str) -> bool:
        """Whether two pieces stay as they are next to each other."""
        return self.merge(left + right) == ([left, right] if left else [right])

    def _longest(self, text: str, at: int) -> str:
        """The longest piece that starts at a place; a character outside the vocabulary stands for itself."""
        near = text[at : at + self.widest]
        size = self.automaton.longest_prefix(near)
        while size > 1 and near[:size] not in self.ids:
            size -= 1
        return near[: max(size, 1)]

    def cut(self, text: str) -> list[str]:
        """Pieces of a text of any length."""
        parts: list[str] = []
        at = 0
        for end, piece in self.automaton.iter_long(text):
            if end + 1 - len(piece) != at or not self.fits(parts[-1] if parts else "", piece):
                break
            parts.append(piece)
            at = end + 1
        if at == len(text):
            return parts  # every longest match is compatible with the one before it
        failed = bytearray(len(text) // 8 + 1)
        piece = self._longest(text, at)
        while at < len(text):
            last = parts[-1] if parts else ""
            while piece:
                to = at + len(piece)
                if not failed[to >> 3] >> (to & 7) & 1 and self.fits(last, piece):
                    break
                piece = self.shorter(piece)
            if piece:
                parts.append(piece)
                at = to
                piece = self._longest(text, at) if at < len(text) else ""
                continue
            failed[at >> 3] |= 1 << (at & 7)
            if not parts:
                raise ValueError("no compatible pieces for this text")
            piece = parts.pop()
            at -= len(piece)
            piece = self.shorter(piece)
        return parts

    def _shorter(self, piece: str) -> str:
        """The longest piece that another one starts with; empty if there is none."""
        return next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.ids), "")

    def _word_ids(self, word: str) -> bytes:
        out = array("i")
        for piece in self.cut(MARK + word):
            i = self.ids.get(piece)
            out.extend([i] if i is not None else [self.byte_ids[b] for b in piece.encode()])
        return out.tobytes()

    def _look_up(self, word: str) -> bytes:
        found = self.older.get(word) or self._word_ids(word)
        if len(word) <= KEPT_CHARS:
            if len(self.words) >= KEPT_WORDS:
                self.older, self.words = self.words, {}
            self.words[word] = found
        return found

    def encode(self, text: str | None, end: bool = True) -> list[int]:
        """Ids of a whole text, with the end id after them; null reads as empty."""
        tail = [self.end] if end else []
        if not text:
            return tail
        known, look_up = self.words.get, self._look_up
        if "  " in text or MARK in text or text[0] == " " or text[-1] == " ":  # several marks stay with the word after them
            words = [w[1:] for w in _SEGMENT.findall(MARK + text.replace(" ", MARK))]
        else:
            words = text.split(" ")
        ids = array("i", b"".join([known(w) or look_up(w) for w in words]))
        return ids.tolist() + tail

    def decode(self, ids: list[int]) -> str:
        """The text of some ids: the space before the first word goes, bytes join to characters."""
        text = b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


@lru_cache(2)
def pieces(model_file: str) -> Pieces:
    """The encoder of a model file, built once per process."""
    return Pieces(model_file)


def encode_table(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` (with the end id) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        coder = pieces(model_file)
        for batch in batches:
            for part in chunks(batch, "_text"):
                ids = [coder.encode(t) for t in part.column("_text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("_key"), pa.array(ids, pa.list_(pa.int32()))], names=["_key", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).mapInArrow(run, f"_key {kind}, ids array<int>").withColumnRenamed("_key", key)


def round_trip(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Digests of what encoding and decoding give for every document.

    ``n_tokens`` counts all ids with the end id, ``ids_sha256`` is of the
    decimal ids joined by spaces, ``decoded_sha256`` of the decoded text. Null
    and empty texts have the end id only and decode to an empty text.
    """

    def digest(data: bytes) -> str:
        return hashlib.sha256(data).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = pieces(model_file)
        number = [str(i) for i in range(len(coder.bytes_of))].__getitem__
        for batch in batches:
            for part in chunks(batch, "_text"):
                counts, ids_sha, text_sha = [], [], []
                for t in part.column("_text").to_pylist():
                    ids = coder.encode(t)
                    counts.append(len(ids))
                    ids_sha.append(digest(" ".join(map(number, ids)).encode()))
                    text_sha.append(digest(coder.decode(ids).encode()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("_key"), pa.array(counts, pa.int64()), pa.array(ids_sha), pa.array(text_sha)],
                    names=["_key", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    return rows.mapInArrow(run, f"_key {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string").withColumnRenamed("_key", key)
