"""SentencePiece BPE encoding and decoding of whole texts with a prefix table.

For every prefix of a text the table stores the last token of that prefix's encoding.
It is unique: an Aho-Corasick automaton lists the vocabulary pieces that end at a
position, and the only one to keep is the piece whose seam with the last token of the
shorter prefix survives merging.  Following the table backwards gives the ids, in time
linear in the text however long its words are.

Pieces hold the word mark only at their start, so no token spans the start of a word;
words are encoded one by one and the encodings of short words are remembered.

Null and empty texts have no tokens but the begin and end ids.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = "▁"
#: Remembered word encodings per Python worker; beyond it the memory starts afresh.
REMEMBERED_WORDS = 80_000
#: Remembered answers to whether one piece can follow another, likewise.
REMEMBERED_SEAMS = 300_000
#: Texts whose ids are handed over together.
TEXTS_AT_ONCE = 500
LONGEST_REMEMBERED = 48

ENCODED = "n_tokens long, ids_sha256 string, decoded_sha256 string"


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary with byte fallback: pieces in id order with their merge scores."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    special: frozenset[int]
    byte_ids: tuple[int, ...]
    begin: int
    end: int
    digest: str = field(default="")

    @classmethod
    def read(cls, path: str) -> PieceModel:
        """Read the vocabulary of a ``.model`` file."""
        import sentencepiece

        file = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(file.get_piece_size())
        pieces = tuple(file.id_to_piece(i) for i in ids)
        byte_ids = tuple(file.piece_to_id(f"<0x{b:02X}>") for b in range(256))
        special = frozenset(i for i in ids if file.is_control(i) or file.is_unknown(i) or file.is_byte(i))
        scores = tuple(file.get_score(i) for i in ids)
        digest = hashlib.sha256(repr((pieces, scores)).encode()).hexdigest()
        return cls(pieces, scores, special, byte_ids, file.bos_id(), file.eos_id(), digest)


class RememberedWords(dict):
    """Packed ids by word, encoded when first met."""

    def __init__(self, encode_word):
        super().__init__()
        self.encode_word = encode_word

    def __missing__(self, word: str) -> bytes:
        packed = self.encode_word(word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = packed
        return packed


class Codec:
    """Encodes and decodes with one vocabulary."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.ids = {p: i for i, p in enumerate(model.pieces) if i not in model.special}
        self.seams: dict[int, bool] = {}
        self.words = RememberedWords(self.encode_word)
        self.chunk = self.chunks()
        byte = {i: bytes([b]) for b, i in enumerate(model.byte_ids)}
        self.surface = [byte.get(i, b"" if i in model.special else p.replace(MARK, " ").encode())
                        for i, p in enumerate(model.pieces)]
        self.bytes_of = byte

    def chunks(self) -> re.Pattern:
        """Splits a text where no piece has characters of both sides, so that no merge crosses."""
        bodies = [p.lstrip(MARK) for p in self.ids]
        if any(MARK in b for b in bodies):
            return re.compile(r"(?s).+")
        other = r"\W\d_" + "".join(re.escape(c) for c in sorted(set("".join(bodies)))
                                  if re.match(r"[^\W\d_]", c) and not c.isalpha())
        if any(re.search(f"[^{other}]", b) and re.search(f"[{other}]", b) for b in bodies):
            return re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
        return re.compile(f"{MARK}*[^{other}]+|{MARK}*(?:(?!{MARK})[{other}])+|{MARK}+")

    @cached_property
    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            found.add_word(piece, (len(piece), i))
        found.make_automaton()
        return found

    def merged(self, text: str) -> list[str]:
        """``text`` after all merges: best score first, leftmost among equals."""
        parts, ids, scores = list(text), self.ids, self.model.scores
        while len(parts) > 1:
            best, at = None, -1
            for k in range(len(parts) - 1):
                i = ids.get(parts[k] + parts[k + 1])
                if i is not None and (best is None or scores[i] > best):
                    best, at = scores[i], k
            if at < 0:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def holds(self, left: int, right: int) -> bool:
        """Whether ``right`` can follow ``left`` (-1: start of the word, or a character without a piece)."""
        want = [self.model.pieces[i] for i in (left, right) if i >= 0]
        return self.merged("".join(want)) == want

    def encode_word(self, word: str) -> bytes:
        """Ids of ``word`` as little-endian unsigned 32-bit integers."""
        n = len(word)
        last, length, seams = [-1] * (n + 1), [1] * (n + 1), self.seams
        done = -1
        for stop, (size, piece) in self.automaton.iter(word):
            if stop > done:
                left = last[stop + 1 - size]
                # One number for both: a worker remembers hundreds of thousands of seams.
                seam = (left + 1 << 32) | piece
                held = seams.get(seam)
                if held is None:
                    if len(seams) >= REMEMBERED_SEAMS:
                        seams.clear()
                    held = seams[seam] = self.holds(left, piece)
                if held:
                    last[stop + 1], length[stop + 1], done = piece, size, stop
        out, at = [], n
        while at:
            if last[at] < 0:
                out.extend(self.model.byte_ids[b] for b in reversed(word[at - 1].encode()))
            else:
                out.append(last[at])
            at -= length[at]
        out.reverse()
        return struct.pack(f"<{len(out)}I", *out)

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text between the begin and end ids, packed like ``encode_word``."""
        ends = [struct.pack("<I", i) for i in (self.model.begin, self.model.end)]
        if not text:
            return b"".join(ends)
        words = self.chunk.findall(MARK + text.replace(" ", MARK))
        return ends[0] + b"".join(map(self.words.__getitem__, words)) + ends[1]

    def decode(self, packed: bytes) -> bytes:
        """The text of packed ids in UTF-8; bytes that form no character become U+FFFD each."""
        ids = np.frombuffer(packed, "<u4").tolist()
        surface = self.surface
        out = b"".join([surface[i] for i in ids])
        first = next((i for i in ids if i not in (self.model.begin, self.model.end)), None)
        try:
            out.decode()
        except UnicodeDecodeError:
            out = self.repaired(ids)
        return out[1:] if first is not None and self.model.pieces[first].startswith(MARK) else out

    def repaired(self, ids: list[int]) -> bytes:
        out, run = [], bytearray()
        for i in [*ids, -1]:
            if i in self.bytes_of:
                run += self.bytes_of[i]
                continue
            while run:
                for size in (1, 2, 3, 4):
                    try:
                        out.append(bytes(run[:size]).decode().encode())
                        del run[:size]
                        break
                    except UnicodeDecodeError:
                        continue
                else:
                    out.append("�".encode())
                    del run[:1]
            out.append(self.surface[i] if i >= 0 else b"")
        return b"".join(out)


_codecs: dict[str, Codec] = {}


def codec_for(model: PieceModel) -> Codec:
    """The codec of ``model`` in this process; later tasks find its remembered words."""
    if model.digest not in _codecs:
        _codecs[model.digest] = Codec(model)
    return _codecs[model.digest]


def encode_ids(text: Column, model: PieceModel) -> Column:
    """The token ids of whole texts as an array column, begin and end ids included."""

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = codec_for(model)
        for texts in batches:
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                yield pd.Series([np.frombuffer(codec.encode(t), "<u4").view("int32")
                                 for t in texts[at:at + TEXTS_AT_ONCE]], dtype=object)

    return ids(text)


def decode_ids(ids: Column, model: PieceModel) -> Column:
    """The texts of token id arrays; null for null."""

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = codec_for(model)
        for rows in batches:
            yield pd.Series([None if r is None else codec.decode(np.asarray(r, "<u4").tobytes()).decode()
                             for r in rows], dtype=object)

    return texts(ids)


def round_trip_digests(text: Column, model: PieceModel) -> Column:
    """Encode whole texts, decode the ids, and digest both: a struct of ``ENCODED``."""

    @F.pandas_udf(ENCODED)
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = codec_for(model)
        for texts in batches:
            rows = []
            for text in texts:
                packed = codec.encode(text)
                rows.append((len(packed) // 4, hashlib.sha256(packed).hexdigest(),
                             hashlib.sha256(codec.decode(packed)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)
