"""Encoding and decoding of texts with a SentencePiece BPE model.

Encoding does not merge pairs step by step. In a merge-based vocabulary every
prefix of a text has exactly one possible last piece, so a table of last pieces
describes the whole encoding:

1. an Aho-Corasick automaton lists the pieces that end at each position;
2. of those, the one that may follow the last piece of the text before it is
   the position's entry (`_Pieces.fits` tests a pair by comparing when its inner
   merges and a merge across its border would happen);
3. the ids are read off backwards from the end of the text.

The table takes time in proportion to the text, however long a run without
spaces is. No piece crosses from a word into the next space or over a line
break, so a text is cut there first and the ids of frequent segments are kept in
a cache of bounded size.

Defined results: a null text gives null ids and a null decoding; an empty text
gives no ids; characters outside the vocabulary become their UTF-8 bytes, as the
model prescribes. Decoding any list of ids follows the model too: byte pieces
that are not valid UTF-8 become U+FFFD.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
NEVER = float("inf")
OTHER = -1
CACHED_SEGMENTS = 500_000
CACHED_PAIRS = 1_000_000


class _Pieces:
    """The vocabulary with its merge order."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        p = self.processor
        self.pieces = [p.id_to_piece(i) for i in range(p.get_piece_size())]
        self.sizes = [len(x) for x in self.pieces]
        special = [p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i) for i in range(p.get_piece_size())]
        self.ids = {p.id_to_piece(i): i for i, other in enumerate(special) if not other}
        self.time = {piece: -p.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = {int(p.id_to_piece(i)[3:5], 16): i for i in range(p.get_piece_size()) if p.is_byte(i)}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) == 1 or self.merged(piece) == [piece]:
                self.automaton.add_word(piece, (self.ids[piece], len(piece)))
        self.automaton.make_automaton()
        crossing = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        lines = any("\n" in piece and len(piece) > 1 for piece in self.ids)
        inner = SPACE if lines else SPACE + "\n"
        self.segments = re.compile("(?s).+" if crossing else f"{SPACE}*[^{inner}]+|{SPACE}+|\n")
        self.edges = lru_cache(maxsize=None)(self._edges)  # one entry for each piece at most
        self.pairs = _Pairs(self)

    def merged(self, text: str, parents: dict[str, tuple[str, str]] | None = None) -> list[str]:
        """The pieces of a short text by merging; `parents` collects which two pieces made which."""
        parts = list(text)
        while True:
            best = min(((self.time.get(a + b, NEVER), k) for k, (a, b) in enumerate(zip(parts, parts[1:]))), default=(NEVER, 0))
            if best[0] == NEVER:
                return parts
            k = best[1]
            if parents is not None:
                parents[parts[k] + parts[k + 1]] = (parts[k], parts[k + 1])
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def _edges(self, piece: str) -> tuple[list[str], list[str]]:
        """What stands at the piece's left and right border while it is merged, first to last."""
        parents: dict[str, tuple[str, str]] = {}
        self.merged(piece, parents)
        sides = []
        for side in (0, 1):
            part, edge = piece, [piece]
            while part in parents:
                part = parents[part][side]
                edge.append(part)
            sides.append(edge[::-1])
        return sides[0], sides[1]

    def fits(self, left: str, right: str) -> bool:
        """Whether `left` and `right` stay apart when their joined text is encoded."""
        a, b, time = self.edges(left)[1], self.edges(right)[0], self.time
        i = j = 0
        while True:
            next_a = time[a[i + 1]] if i + 1 < len(a) else NEVER
            next_b = time[b[j + 1]] if j + 1 < len(b) else NEVER
            across = time.get(a[i] + b[j], NEVER)
            if across < next_a and across <= next_b:
                return False
            if next_a == next_b == NEVER:
                return True
            if next_a <= next_b:
                i += 1
            else:
                j += 1

    def encode_segment(self, text: str) -> list[int]:
        """Ids of a segment from its table of last pieces."""
        last = [OTHER] * (len(text) + 1)  # by length of the prefix; a character outside the vocabulary stays OTHER
        known, fits = len(self.pieces), self.pairs
        for end, (piece, size) in self.automaton.iter(text):
            if last[end + 1] < 0:
                before = last[end + 1 - size]
                if before < 0 or fits[before * known + piece]:
                    last[end + 1] = piece
        out: list[int] = []
        k = len(text)
        while k > 0:
            piece = last[k]
            if piece >= 0:
                out.append(piece)
                k -= self.sizes[piece]
                continue
            k -= 1
            if self.byte_ids:
                out.extend(self.byte_ids[x] for x in reversed(text[k].encode()))
            elif not out or out[-1] != self.processor.unk_id():
                out.append(self.processor.unk_id())
        return out[::-1]


class _Pairs(dict):
    """Answers of `fits` by pair of ids, kept for a bounded number of pairs."""

    def __init__(self, vocabulary: _Pieces):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, pair: int) -> bool:
        names = self.vocabulary.pieces
        answer = self.vocabulary.fits(names[pair // len(names)], names[pair % len(names)])
        if len(self) < CACHED_PAIRS:
            self[pair] = answer
        return answer


class _Segments(dict):
    """Ids of segments as int32 bytes, computed when first asked for."""

    def __init__(self, pieces: _Pieces):
        super().__init__()
        self.pieces = pieces

    def __missing__(self, segment: str) -> bytes:
        ids = array("i", self.pieces.encode_segment(segment)).tobytes()
        if len(self) < CACHED_SEGMENTS and len(segment) < 64:
            self[segment] = ids
        return ids


class PieceCodec:
    """Encoder and decoder for the bytes of one model file."""

    def __init__(self, model: bytes):
        self.pieces = _Pieces(model)
        self.cache = _Segments(self.pieces)
        p = self.pieces.processor
        spec = sentencepiece_model_pb2.ModelProto.FromString(model).normalizer_spec
        plain = spec.add_dummy_prefix and not spec.precompiled_charsmap and not spec.remove_extra_whitespaces and spec.escape_whitespaces
        self.normalize = (lambda text: SPACE + text.replace(" ", SPACE)) if plain else p.normalize
        self.surfaces = [self._surface(p, i) for i in range(p.get_piece_size())]
        self.strips_first_space = p.normalize("a").startswith(SPACE)
        self.controls = {i for i in range(p.get_piece_size()) if p.is_control(i)}
        self.byte_values = {i: x for x, i in self.pieces.byte_ids.items()}

    @staticmethod
    def _surface(p, i: int) -> bytes:
        if p.is_control(i):
            return b""
        if p.is_unknown(i):
            return " ⁇ ".encode()
        if p.is_byte(i):
            return bytes([int(p.id_to_piece(i)[3:5], 16)])
        return p.id_to_piece(i).replace(SPACE, " ").encode()

    def encode_bytes(self, text: str) -> bytes:
        """The ids of a text as little-endian int32."""
        return b"".join(map(self.cache.__getitem__, self.pieces.segments.findall(self.normalize(text)))) if text else b""

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_bytes(text), dtype=np.int32).tolist()

    def decode(self, ids: list[int]) -> str:
        try:
            text = b"".join(map(self.surfaces.__getitem__, ids)).decode() if self.controls.isdisjoint(ids) else self._decode_runs(ids)
        except UnicodeDecodeError:
            text = self._decode_runs(ids)
        if self.strips_first_space and text.startswith(" "):
            first = next(i for i in ids if self.surfaces[i])
            if first not in self.byte_values and first != self.pieces.processor.unk_id():
                return text[1:]
        return text

    def _decode_runs(self, ids: list[int]) -> str:
        """Each run of byte pieces by itself: a byte that starts no character gives U+FFFD."""
        out, run = [], bytearray()
        for i in [*ids, None]:
            if i in self.byte_values:
                run.append(self.byte_values[i])
                continue
            k = 0
            while k < len(run):
                for width in (1, 2, 3, 4):
                    try:
                        out.append(bytes(run[k : k + width]).decode())
                        k += width
                        break
                    except UnicodeDecodeError:
                        pass
                else:
                    out.append("�")
                    k += 1
            run.clear()
            if i is not None:
                out.append(self.surfaces[i].decode())
        return "".join(out)


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """One codec for each model in a Python process."""
    return PieceCodec(model)


def read_model(spark: SparkSession, path: str) -> bytes:
    """A model file's bytes, from any store that Spark reads; a vocabulary's size doesn't follow the corpus."""
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def encode_column(text: Column, model: bytes) -> Column:
    """array<int> of piece ids for a string column."""

    def run(texts: pa.Array) -> pa.Array:
        own = codec(model)
        parts = [None if t is None else own.encode_bytes(t) for t in texts.to_pylist()]
        ends = np.cumsum([0, *(len(x or b"") // 4 for x in parts)], dtype=np.int64)
        values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(x or b"" for x in parts))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values, mask=pa.array([x is None for x in parts]))

    return F.arrow_udf(run, "array<int>")(text)


def decode_column(ids: Column, model: bytes) -> Column:
    """The text of a column of piece ids."""

    def run(lists: pa.Array) -> pa.Array:
        own = codec(model)
        return pa.array((None if not x.is_valid else own.decode(x.values.to_numpy(zero_copy_only=False).tolist()) for x in lists), pa.string())

    return F.arrow_udf(run, "string")(ids)
