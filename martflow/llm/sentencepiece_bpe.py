"""SentencePiece byte-pair encoding and decoding with a prefix table.

A merge-type vocabulary gives every prefix of a text exactly one last token: the token
ending there that may stand after the last token of the prefix before it.  One pass over
the dictionary matches of a text fills the table of last tokens, and following it
backwards from the end gives the ids, without any merging of the text itself.
"""

from __future__ import annotations

import re
from array import array

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from martflow.llm.text_blocks import add_text_columns

SPACE = "▁"
CACHED_SEGMENTS = 200_000
CACHED_PAIRS = 500_000


class PieceTable(dict):
    """Encoder and decoder for the content of one model file.

    Supports BPE models with byte fallback, an added leading space, no other text
    normalisation, and spaces only at the start of pieces.  As a dict it maps text
    segments to their ids (little-endian unsigned 32-bit), kept while there is room.
    """

    def __init__(self, model: bytes):
        sp = SentencePieceProcessor(model_proto=model)
        n = sp.get_piece_size()
        self.begin, self.end = (array("I", [i]).tobytes() for i in (sp.bos_id(), sp.eos_id()))
        self.byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.ids = {sp.id_to_piece(i): i for i in range(n)
                    if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))}
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("the model has pieces with a space after other characters")
        if "\n" in self.ids:
            raise ValueError("the model joins line feeds with other characters")
        self.rank = {p: -sp.get_score(i) for p, i in self.ids.items() if len(p) > 1}
        if max(r for p, r in self.rank.items() if p.strip(SPACE)) >= min(
                (r for p, r in self.rank.items() if not p.strip(SPACE)), default=float("inf")):
            raise ValueError("the model joins spaces before it joins words")
        self.decoded = [b""] * n
        for piece, i in self.ids.items():
            self.decoded[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.decoded[i] = bytes([b])
        # The last merge that makes a piece; pieces that merging never makes take no part.
        self.halves: dict[str, tuple[str, str]] = {}
        self.matcher = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) == 1:
                self.matcher.add_word(piece, piece)
            elif piece.strip(SPACE) and (parts := self._last_merge(piece)):
                self.halves[piece] = parts
                self.matcher.add_word(piece, piece)
        self.matcher.make_automaton()
        self.pairs: dict[tuple[str, str], bool] = {}
        self.segments = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        parts, never = list(piece), float("inf")
        while len(parts) > 2:
            rank, i = min((self.rank.get(a + b, never), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == never:
                return None
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[1]

    def fits(self, left: str, right: str) -> bool:
        """Whether encoding the text ``left + right`` gives exactly these two tokens.

        Undoes the merges of both from the latest on and looks for an earlier merge
        that would have joined characters across their border.
        """
        limit = float("inf")
        while True:
            if self.rank.get(left + right, limit) < limit:
                return False
            a, b = self.halves.get(left), self.halves.get(right)
            if not a and not b:
                return True
            # Of two equal merges the left one comes first, so the right one is undone first.
            if not b or (a and self.rank[left] > self.rank[right]):
                limit, left = self.rank[left], a[1]
            else:
                limit, right = self.rank[right] + 0.5, b[0]

    def word(self, text: str) -> list[str]:
        """Tokens of a text with no space but a leading one; an unknown character is a token."""
        last: list[str | None] = [None] * len(text)
        pairs = self.pairs
        for end, piece in self.matcher.iter(text):
            if last[end] is None:
                start = end - len(piece)
                before = last[start] if start >= 0 else None
                if before is not None:
                    pair = (before, piece)
                    fit = pairs.get(pair)
                    if fit is None:
                        if len(pairs) >= CACHED_PAIRS:
                            pairs.clear()
                        fit = pairs[pair] = self.fits(before, piece)
                    if not fit:
                        continue
                last[end] = piece
        tokens, end = [], len(text)
        while end:
            piece = last[end - 1] or text[end - 1]
            tokens.append(piece)
            end -= len(piece)
        return tokens[::-1]

    def spaces(self, n: int) -> list[str]:
        """Tokens of ``n`` spaces; equal merges are done from the left."""
        parts, never = [SPACE] * n, float("inf")
        low = min((r for p, r in self.rank.items() if not p.strip(SPACE)), default=never)
        i = 0
        while i + 1 < len(parts):
            if self.rank.get(parts[i] + parts[i + 1], never) == low:
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
                i = max(0, i - 1)
            else:
                i += 1
        return parts

    def __missing__(self, segment: str) -> bytes:
        word = segment.lstrip(SPACE)
        run = len(segment) - len(word)
        tokens = self.word(SPACE * bool(run) + word)
        if run > 1:
            tokens = self.spaces(run) + tokens[1:] if tokens[0] == SPACE else self.spaces(run - 1) + tokens
        ids = array("I")
        for t in tokens:
            if t in self.ids:
                ids.append(self.ids[t])
            else:
                ids.extend(self.byte_ids[b] for b in t.encode())
        packed = ids.tobytes()
        if len(segment) <= 64:
            if len(self) >= CACHED_SEGMENTS:
                self.clear()
            self[segment] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of a text with the begin and end ids."""
        text = SPACE + text.replace(" ", SPACE) if text else ""
        return b"".join([self.begin, *map(self.__getitem__, self.segments.findall(text)), self.end])

    def decode(self, ids: bytes) -> str:
        """Text of encoded ids, without the added leading space."""
        text = b"".join(map(self.decoded.__getitem__, array("I", ids))).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


_tables: dict[bytes, PieceTable] = {}


def piece_table(model: bytes) -> PieceTable:
    """The table of a model, built once in each Python process."""
    if model not in _tables:
        _tables.clear()
        _tables[model] = PieceTable(model)
    return _tables[model]


def encode_and_decode(documents: DataFrame, model: bytes) -> DataFrame:
    """Encode whole texts and decode the ids again.

    Adds ``token_ids`` (binary, the ids with begin and end id as little-endian unsigned
    32-bit integers, as token files hold them) and ``decoded_text``; columns of these
    names in the input are replaced, all others stay.  A null text is encoded as an
    empty one.  Each row is worked on by itself: no shuffle, and only one block of texts
    is in a task's memory at a time.  ``model`` is the content of a model file.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def block(texts: pa.Array) -> list[pa.Array]:
        table = piece_table(shared.value)
        ids = [table.encode(t or "") for t in texts.to_pylist()]
        return [pa.array(ids, pa.binary()), pa.array([table.decode(i) for i in ids], pa.string())]

    return add_text_columns(documents, "token_ids binary, decoded_text string", block)
