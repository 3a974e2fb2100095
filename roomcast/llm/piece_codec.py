"""Encoding to and from the pieces of a SentencePiece byte-pair model.

The encoder is a Viterbi search over the boundaries of a text. A step from one
piece to the next is possible only if the model's merges leave the two apart;
then exactly one path leads to each boundary, and it is the encoding of the
text up to there. Steps reach back one piece at most, so the search keeps a
window of that length and commits ids as soon as all paths in it share a
boundary.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from roomcast.llm.storage import small_batches

SPACE = "▁"
MEMO_ENTRIES = 1 << 18
SEGMENT_ENTRIES = 1 << 19
#: Searches of texts that begin with the same few characters share their first steps.
HEAD = 4
SHORT = (2, 1)


class PieceCodec:
    """Encodes and decodes with the vocabulary of one serialized byte-pair model."""

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.model.get_piece_size()
        pieces = [self.model.id_to_piece(i) for i in range(size)]
        self.ids = {p: i for i, p in enumerate(pieces) if not (
            self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i)
            or self.model.is_unused(i))}
        self.scores = {p: self.model.get_score(i) for p, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.byte_ids = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.raw = [b"" if self.model.is_control(i) else p.replace(SPACE, " ").encode()
                    for i, p in enumerate(pieces)]
        for value, i in enumerate(self.byte_ids):
            if self.model.is_byte(i):
                self.raw[i] = bytes([value])
        self.memo: dict[tuple[str, str], bool] = {}
        self.splits: dict[str, tuple[str, str] | None] = {}
        self.edges: dict[tuple[str, int], list[tuple[str, float]]] = {}
        self.heads: dict[str, list[str]] = {}
        self.segments: dict[str, bytes] = {}

    @cached_property
    def known(self) -> dict[str, str]:
        """One string for each piece; comparing it with itself is quick, and so are pairs of them."""
        return {p: p for p in self.ids}

    @cached_property
    def packed(self) -> dict[str, bytes]:
        """Each piece's id as the bytes of an int."""
        return {p: i.to_bytes(4, sys.byteorder) for p, i in self.ids.items()}

    @cached_property
    def endings(self) -> dict[str, tuple[int, ...]]:
        """For the last three characters, the lengths of pieces with that end, longest first."""
        lengths: dict[str, set[int]] = {}
        for piece in self.ids:
            if len(piece) > 2:
                lengths.setdefault(piece[-3:], set(SHORT)).add(len(piece))
        return {end: tuple(sorted(found, reverse=True)) for end, found in lengths.items()}

    @cached_property
    def parts(self) -> re.Pattern | None:
        """A pattern that cuts texts where no piece crosses, so that all paths meet there.

        These are the places before a space mark, around a line end, and from a
        word to a following sign; a few word characters that pieces join to
        signs are left out. The parts can be encoded alone, and remembered.
        """
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.ids):
            return None
        letters = set(re.findall(r"\w", "".join(self.ids)))
        joined = {a for p in self.ids for a, b in zip(p, p[1:], strict=False)
                  if a in letters and b not in letters and b != SPACE}
        joined = re.escape("".join(sorted(joined | {"_"})))
        return re.compile(rf"{SPACE}*[^\W{joined}]++(?![{joined}])|{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")

    def _split(self, piece: str) -> tuple[str, str] | None:
        """The two parts whose merge makes ``piece``; none if merging its characters fails."""
        if piece not in self.splits:
            out = list(piece)
            while len(out) > 2:
                made = [self.scores.get(a + b, -np.inf) for a, b in zip(out, out[1:], strict=False)]
                if (best := max(made)) == -np.inf:
                    break
                at = made.index(best)
                out[at:at + 2] = [out[at] + out[at + 1]]
            self.splits[piece] = tuple(out) if len(out) == 2 else None
        return self.splits[piece]

    def _edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """What stands at one edge of ``piece`` while it is merged, and the score that ends it."""
        if (piece, side) not in self.edges:
            out, inner = [(piece, -np.inf)], piece
            while len(inner) > 1:
                score, inner = self.scores[inner], self._split(inner)[side]
                out.append((inner, score))
            self.edges[piece, side] = out[::-1]
        return self.edges[piece, side]

    def _apart(self, left: str, right: str) -> bool:
        """Whether ``right`` can follow ``left``; an empty ``left`` is the start.

        Merges happen from the best score down, the leftmost first. So the two
        are one encoding unless, at some point, the parts at their border make
        a piece with a better score than the merges that would end these parts.
        """
        if len(right) > 1 and self._split(right) is None:
            return False
        if not left:
            return True
        ends, starts = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = ends[i], starts[j]
            score = self.scores.get(a + b)
            if score is not None and score > a_ends and score >= b_ends:
                return False
            if i + j + 2 == len(ends) + len(starts):
                return True
            if a_ends >= b_ends:
                i += 1
            else:
                j += 1

    def _advance(self, text: str, last: list[str], base: int, stop: int) -> None:
        """Extend ``last`` up to boundary ``stop``, trying the longest pieces first."""
        known, memo, endings = self.known.get, self.memo, self.endings.get
        for end in range(base + len(last), stop + 1):
            for length in endings(text[end - 3 if end > 3 else 0:end], SHORT):
                begin = end - length
                if begin < 0:
                    continue
                piece = known(text[begin:end])
                if piece is None:
                    if length > 1:
                        continue
                    piece = text[begin:end]
                pair = last[begin - base], piece
                possible = memo.get(pair)
                if possible is None:
                    if len(memo) >= MEMO_ENTRIES:
                        memo.clear()
                    possible = memo[pair] = self._apart(*pair)
                if possible:
                    last.append(piece)
                    break

    def stream(self, text: str) -> Iterator[str]:
        """The pieces of a normalised text of any length, with a window of bounded size."""
        last = [""]  # last[i]: the piece that ends at boundary base + i
        base = 0
        while base + len(last) <= len(text):
            self._advance(text, last, base, min(len(text), base + 8 * self.longest))
            if base + len(last) <= len(text):
                shared = self._meeting(last)
                yield from self._path(last, shared)
                base += shared
                last = last[shared:]
        yield from self._path(last, len(last) - 1)

    def _meeting(self, last: list[str]) -> int:
        """The latest boundary on the paths of all positions that a next piece can reach."""
        front = set(range(len(last) - self.longest, len(last)))
        while len(front) > 1:
            at = max(front)
            front.remove(at)
            front.add(at - len(last[at]))
        return front.pop()

    @staticmethod
    def _path(last: list[str], at: int) -> list[str]:
        out = []
        while at > 0:
            out.append(last[at])
            at -= len(last[at])
        return out[::-1]

    def _packed(self, text: str) -> bytes:
        if len(text) <= 8 * self.longest:  # fits one window
            last = self._begun(text[:HEAD])
            self._advance(text, last, 0, len(text))
            pieces = self._path(last, len(text))
        else:
            pieces = self.stream(text)
        return b"".join([self.packed.get(piece) or self._bytes(piece) for piece in pieces])

    def _begun(self, head: str) -> list[str]:
        """The search up to the end of ``head``, for a text that begins with it."""
        last = self.heads.get(head)
        if last is None:
            if len(self.heads) >= MEMO_ENTRIES:
                self.heads.clear()
            last = self.heads[head] = [""]
            self._advance(head, last, 0, len(head))
        return last.copy()

    def _bytes(self, character: str) -> bytes:
        """The ids of a character that is no piece: one for each of its bytes."""
        return np.array([self.byte_ids[b] for b in character.encode()], np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, the same as the model's own library gives."""
        text = self.model.normalize(text)
        if self.parts is None:
            return np.frombuffer(self._packed(text), np.int32)
        known = self.segments.get
        return np.frombuffer(b"".join([known(p) or self._segment(p) for p in self.parts.findall(text)]), np.int32)

    def _segment(self, part: str) -> bytes:
        """Encode a part that is not remembered yet; long ones never are."""
        packed = self._packed(part)
        if len(part) <= 64:
            if len(self.segments) >= SEGMENT_ENTRIES:
                self.segments.clear()
            self.segments[part] = packed
        return packed

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the space that encoding puts in front."""
        raw = b"".join(map(self.raw.__getitem__, ids.tolist()))
        return raw.removeprefix(b" ").decode(errors="replace")


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The serialized model ``name`` in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``text`` and ``ids`` (array of int) for every row of ``docs``.

    Whole texts are encoded. Null and empty texts have no ids. Further columns
    are ignored. The model (about half a megabyte) travels with the tasks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch in small_batches(batches):
            rows = [codec.encode(t or "") for t in batch.column(1).to_pylist()]
            offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
            values = np.concatenate([*rows, np.empty(0, np.int32)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.ListArray.from_arrays(offsets, values)],
                ["doc_id", "text", "ids"])

    source = docs.select("doc_id", "text")
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, text string, ids array<int>")


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``decoded``, the text of ``ids``, to the rows of :func:`encode_texts`.

    It equals the text, except that the space mark U+2581 comes back as a
    space. Null ids give an empty text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch in small_batches(batches):
            at = batch.schema.get_field_index("ids")
            texts = [codec.decode(np.asarray(i.values)) if i.is_valid else "" for i in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())]))
