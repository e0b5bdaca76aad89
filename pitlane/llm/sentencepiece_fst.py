"""SentencePiece encoding and decoding as a shortest path through a transducer.

Encoding composes three machines: a normaliser (spaces become marks, one mark
goes in front), a piece transducer that reads characters and writes piece ids
(or the ids of a character's bytes), and an acceptor that weighs neighbouring
pieces. In a byte-pair model a split is the model's own exactly when every
two neighbours, merged afresh by the model's rules, come out as the same two
pieces. Such neighbours weigh zero and all others infinity, so the path of
least total weight in the tropical semiring is the only finite one, and it
equals the result of running all merges.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from pitlane.llm.text_blocks import Texts, measure_rows

MARK = "▁"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
NEVER = float("-inf")
#: Entries of each table of things already worked out, per worker; full tables start afresh.
REMEMBERED = 400_000


class Paths(dict):
    """Piece ids by part of a text, searched for when they are first asked for."""

    def __init__(self, search: Callable[[str], list[int]]) -> None:
        self.search = search

    def __missing__(self, part: str) -> list[int]:
        path = self.search(part)
        if len(part) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[part] = path
        return path


class PieceTransducer:
    """The transducer of one byte-pair model with byte fallback and no character map."""

    def __init__(self, model: bytes) -> None:
        spec = model_format.ModelProto.FromString(model)
        kinds = {p.type for p in spec.pieces}
        if spec.trainer_spec.model_type != model_format.TrainerSpec.BPE or not spec.trainer_spec.byte_fallback:
            raise ValueError("the model must be a byte-pair model with byte fallback")
        if spec.normalizer_spec.precompiled_charsmap or spec.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("the model's normaliser must keep all characters and white space")
        if kinds - {NORMAL, UNKNOWN, CONTROL, BYTE} or spec.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("the model has pieces of a kind that isn't supported")
        self.prefix = MARK if spec.normalizer_spec.add_dummy_prefix else ""
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == NORMAL}
        self.scores = {p.piece: p.score for p in spec.pieces if p.type == NORMAL}
        self.byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == BYTE}
        byte_of = {i: bytes([b]) for b, i in self.byte_ids.items()}
        unknown = spec.trainer_spec.unk_surface.encode()
        self.surfaces = [
            p.piece.replace(MARK, " ").encode() if p.type == NORMAL
            else byte_of[i] if p.type == BYTE
            else unknown if p.type == UNKNOWN
            else b""
            for i, p in enumerate(spec.pieces)
        ]
        # States of the piece transducer: the next one by character, and under "" the piece that ends there.
        self.start: dict = {}
        for piece in self.ids:
            state = self.start
            for character in piece:
                state = state.setdefault(character, {})
            state[""] = piece
        self.parts = re.compile(self._parts())
        self.paths = Paths(self.shortest_path)
        self.histories: dict[str, list[tuple[float, str, str]]] = {}
        self.neighbours: dict[tuple[str, str], bool] = {}

    def _parts(self) -> str:
        """Cuts that every path shares, as no piece reaches across them.

        They lie before marks, around characters that no piece has, and
        between a letter and punctuation. Shorter parts repeat more often.
        """
        if any(MARK in p.lstrip(MARK) for p in self.ids):
            return "(?s).+"
        used = {c for p in self.ids for c in p}
        alone = {chr(c) for c in range(128)} - used
        after_letter = {b for p in self.ids for a, b in pairwise(p) if a.isalnum()}
        opening = {c for c in used if not c.isalnum() and c != MARK} - after_letter
        stops, signs = (re.escape("".join(sorted(x or {"\0"}))) for x in (alone, opening))
        letters, others = r"[^\W_]++", rf"(?:_|[^\w{MARK}{stops}])++"
        joined = f"(?:(?![{signs}]){others}(?:{letters})?)*+"
        return f"{MARK}*+(?:{others})?{letters}{joined}|{MARK}*+{others}|{MARK}++|[{stops}]"

    def _history(self, piece: str) -> list[tuple[float, str, str]]:
        """How the model's merges build a piece: before each, its score and the outer symbols.

        The best score goes first, then the leftmost pair. The last entry, with
        no merge left, has the piece itself, or two symbols if it isn't reached.
        """
        known = self.histories.get(piece)
        if known is not None:
            return known
        symbols, steps = list(piece), []
        while True:
            best, at = NEVER, -1
            for i in range(len(symbols) - 1):
                score = self.scores.get(symbols[i] + symbols[i + 1], NEVER)
                if score > best:
                    best, at = score, i
            steps.append((best, symbols[0], symbols[-1]))
            if at < 0:
                break
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        if len(self.histories) >= REMEMBERED:
            self.histories.clear()
        self.histories[piece] = steps
        return steps

    def _may_follow(self, piece: str, following: str) -> bool:
        """Replay both pieces' merges, best first: does a merge across the border ever come first?"""
        right = self._history(following)
        allowed = right[-1][1] == following
        if allowed and piece:
            left = self._history(piece)
            i = j = 0
            while True:
                own, _, end = left[i]
                other, start, _ = right[j]
                across = self.scores.get(end + start, NEVER)
                if across > own and across >= other:
                    allowed = False
                    break
                if own == other == NEVER:
                    break
                if own >= other:
                    i += 1
                else:
                    j += 1
        if len(self.neighbours) >= REMEMBERED:
            self.neighbours.clear()
        self.neighbours[piece, following] = allowed
        return allowed

    def _arcs(self, part: str, at: int) -> list[str]:
        """What the piece transducer can read next, longest last; one character always can."""
        end, first, length = at + 1, part[at], len(part)
        arcs, state = [first], self.start.get(first)
        while state is not None and end < length and (state := state.get(part[end])) is not None:
            if "" in state:
                arcs.append(state[""])
            end += 1
        return arcs

    def shortest_path(self, part: str) -> list[int]:
        """Piece ids along the path of finite weight.

        Longer pieces are tried first. A state (place and last piece) from
        which every way on has infinite weight is never entered again, so the
        search takes time in proportion to the length of the text.
        """
        follows, known, length = self._may_follow, self.neighbours, len(part)
        at, last, arcs, before, dead = 0, "", None, [], set()
        while at < length:
            if arcs is None:
                arcs = self._arcs(part, at)
            while arcs:
                piece = arcs.pop()
                allowed = known.get((last, piece))
                if allowed is None:
                    allowed = follows(last, piece)
                if allowed and (not dead or (at + len(piece), piece) not in dead):
                    before.append((at, last, arcs))
                    at, last, arcs = at + len(piece), piece, None
                    break
            else:
                dead.add((at, last))
                at, last, arcs = before.pop()
        out: list[int] = []
        for piece in [*[step[1] for step in before[1:]], last]:  # a character that is no piece is written as its bytes
            own = self.ids.get(piece)
            if own is not None:
                out.append(own)
            else:
                out += [self.byte_ids[b] for b in piece.encode()]
        return out

    def encode(self, text: str) -> list[int]:
        parts = self.parts.findall(self.prefix + text.replace(" ", MARK)) if text else ()
        return list(chain.from_iterable(map(self.paths.__getitem__, parts)))

    def decode(self, ids: list[int]) -> str:
        """The text that ids spell; bytes that aren't UTF-8 become replacement characters."""
        text = b"".join(map(self.surfaces.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text[:1] == " " else text


@lru_cache(maxsize=2)
def compiled(model: bytes) -> PieceTransducer:
    """The transducer of a model, built once in each worker."""
    return PieceTransducer(model)


def encode_texts(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Every document as ``row``, with ``encoded.token_ids`` and the text decoded from them again.

    Whole texts are encoded, without start or end marks. A null or empty text
    has no ids and decodes to an empty text. The decoded text equals the
    original except that a literal mark (U+2581) comes back as a space. The
    model goes to the workers as one value; its size is that of its vocabulary.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: Texts) -> list[pa.Array]:
        machine = compiled(sent.value)
        joined, bounds = texts.data.tobytes(), texts.bounds.tolist()
        ids, lengths, decoded = [], [0], []
        for a, b in zip(bounds, bounds[1:], strict=False):
            own = machine.encode(joined[a:b].decode("utf-8", "replace"))
            decoded.append(machine.decode(own))
            ids.append(np.array(own, np.int32))
            lengths.append(len(own))
        flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
        return [
            pa.ListArray.from_arrays(pa.array(np.cumsum(lengths), pa.int32()), pa.array(flat)),
            pa.array(decoded, pa.string()),
        ]

    return measure_rows(docs, text, "encoded", "token_ids array<int>, decoded string", run)


def tokenized(docs: DataFrame, model: bytes) -> DataFrame:
    """Ids, number of ids and decoded text of each document, and whether it came back unchanged."""
    encoded = F.col("encoded")
    return encode_texts(docs, model).select(
        F.col("row.doc_id").alias("doc_id"),
        encoded["token_ids"].alias("token_ids"),
        F.size(encoded["token_ids"]).alias("n_tokens"),
        encoded["decoded"].alias("decoded"),
        (encoded["decoded"] == F.coalesce(F.col("row.text"), F.lit(""))).alias("lossless"),
    )
