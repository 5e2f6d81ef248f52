"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The transducer composes the model's normaliser, its pieces and the byte fallback. For a byte-pair
model the state remembers the last piece: an arc costs nothing if the model, given both pieces'
text, would cut it just there, and is barred otherwise. The path of least cost (the shortest path
in the tropical semiring) is then exactly the model's own segmentation.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewlens.llm.batches import append_columns

SPACE = "▁"
MEMO_SIZE = 1_000_000
HEAD = 4


Edge = list[tuple[str, float]]


@dataclass
class PieceModel:
    """What the transducer needs of a model file; `edges` holds what `edges_of` says of each piece."""

    scores: dict[str, float]
    edges: dict[str, tuple[Edge, Edge]]
    ids: dict[str, int]
    byte_ids: list[int]
    unknown_id: int
    outputs: list[bytes]
    leading_space: bool
    squeeze_spaces: bool


def edges_of(piece: str, score_of: Callable[[str], float | None]) -> tuple[Edge, Edge]:
    """The parts that stand first and last while the model builds a piece, each with the score
    of the merge that ends it. Merges go by falling score, the leftmost first."""
    parts, first, final, before = list(piece), [], [], math.inf
    while True:
        best, place = -math.inf, -1
        for i in range(len(parts) - 1):
            score = score_of(parts[i] + parts[i + 1])
            if score is not None and score > best:
                best, place = score, i
        if place < 0:
            break
        if best > before:
            raise ValueError(f"piece {piece!r}: a longer piece scores above its parts")
        if place == 0:
            first.append((parts[0], best))
        if place == len(parts) - 2:
            final.append((parts[-1], best))
        parts[place : place + 2] = [parts[place] + parts[place + 1]]
        before = best
    whole = [(piece, -math.inf)] if len(parts) == 1 else []
    return (first + whole, final + whole) if whole else ([], [])


def read_model(path: str) -> PieceModel:
    """Read a byte-pair SentencePiece model file that normalises by white space rules only."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    kinds = proto.ModelProto.SentencePiece
    if model.trainer_spec.model_type != proto.TrainerSpec.BPE or model.normalizer_spec.precompiled_charsmap or any(p.type == kinds.USER_DEFINED for p in model.pieces):
        raise ValueError(f"{path}: only byte-pair models without a character map or user-defined pieces are supported")
    normal = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
    of_byte = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
    outputs = [b""] * len(model.pieces)
    for piece, i in normal.items():
        outputs[i] = piece.replace(SPACE, " ").encode()
    for byte, i in of_byte.items():
        outputs[i] = bytes([byte])
    unknown = next(i for i, p in enumerate(model.pieces) if p.type == kinds.UNKNOWN)
    outputs[unknown] = model.trainer_spec.unk_surface.encode()
    scores = {p: model.pieces[i].score for p, i in normal.items()}
    return PieceModel(
        scores,
        {p: edges_of(p, scores.get) for p in scores},
        normal,
        [of_byte[b] for b in range(256)] if len(of_byte) == 256 else [],
        unknown,
        outputs,
        model.normalizer_spec.add_dummy_prefix,
        model.normalizer_spec.remove_extra_whitespaces,
    )


def make_encoder(model: PieceModel) -> Callable[[str], list[int]]:
    """Compile the transducer; the returned function gives a text's piece ids."""
    scores, edges = model.scores, model.edges
    score_of = scores.get
    longer: dict[str, set[int]] = {}
    for piece in scores:
        if len(piece) > HEAD:
            longer.setdefault(piece[:HEAD], set()).add(len(piece))
    arcs: dict[str, tuple[int, ...]] = {}  # lengths to try where the next characters are these
    follows: dict[tuple[str, str], bool] = {}
    memo: dict[str, tuple[int, ...]] = {}

    def arc_lengths(head: str) -> tuple[int, ...]:
        if len(arcs) > MEMO_SIZE:
            arcs.clear()
        within = [n for n in range(len(head), 0, -1) if n == 1 or head[:n] in scores]
        arcs[head] = found = (*sorted(longer.get(head, ()), reverse=True), *within)
        return found

    def free(last: str, piece: str) -> bool:
        """Whether the arc for `piece` is open in the state left by `last` (empty at the start).

        It is barred if the model would join a part of each before either part is used up.
        """
        if len(follows) > MEMO_SIZE:
            follows.clear()
        alone = [(piece, -math.inf)]
        starts = edges[piece][0] if piece in edges else alone  # a character that is no piece stays alone
        known = bool(starts)
        for right, right_end in starts:
            for left, left_end in edges[last][1] if last in edges else ():
                score = score_of(left + right)
                if score is not None and score > left_end and score >= right_end:
                    known = False
        follows[last, piece] = known
        return known

    def symbols(piece: str) -> list[int]:
        if piece in model.ids:
            return [model.ids[piece]]
        return [model.byte_ids[b] for b in piece.encode("utf-8", "replace")] if model.byte_ids else [model.unknown_id]

    def shortest_path(part: str) -> tuple[int, ...]:
        """Ids along the path of free arcs from start to end.

        Each prefix has at most one such path, so a position that led nowhere is never tried again.
        Long arcs come first: they are nearly always right.
        """
        path: list[str] = []
        last, at, end, stuck = "", 0, len(part), set()
        while at < end:
            head = part[at : at + HEAD]
            for length in arcs.get(head) or arc_lengths(head):
                after = at + length
                piece = part[at:after]
                if after > end or after in stuck or (length > HEAD and piece not in scores):
                    continue
                known = follows.get((last, piece))
                if free(last, piece) if known is None else known:
                    path.append(piece)
                    last, at = piece, after
                    break
            else:
                stuck.add(at)
                at -= len(path.pop())
                last = path[-1] if path else ""
        return tuple(chain.from_iterable(map(symbols, path)))

    # No piece reaches from a word into the next white space, so parts of a text are cut apart there.
    joins_words = any(SPACE in p.lstrip(SPACE) for p in scores)
    joins_lines = any("\n" in p and len(p) > 1 for p in scores)
    cut = re.compile(r"(?s).+" if joins_words else rf"{SPACE}*[^{SPACE}]+|{SPACE}+" if joins_lines else rf"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")

    def encode(text: str) -> list[int]:
        if model.squeeze_spaces:
            text = re.sub(" +", " ", text.strip(" "))
        if not text:
            return []
        text = text.replace(" ", SPACE)
        parts = cut.findall(SPACE + text if model.leading_space else text)
        found = list(map(memo.get, parts))
        if None in found:
            for i, part in enumerate(parts):
                if found[i] is None:
                    found[i] = memo.get(part) or shortest_path(part)
                    if len(part) <= 32:
                        memo[part] = found[i]
            if len(memo) > MEMO_SIZE:
                memo.clear()
        return list(chain.from_iterable(found))

    return encode


def make_decoder(model: PieceModel) -> Callable[[list[int]], str]:
    """The inverse transducer: ids to text, undecodable bytes becoming replacement characters."""

    def decode(ids: list[int]) -> str:
        text = b"".join(map(model.outputs.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if model.leading_space and text[:1] == " " else text

    return decode


def list_array(lists: list[list[int]]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.fromiter(chain.from_iterable(lists), dtype=np.int32, count=offsets[-1])))


def encode_pieces(docs: DataFrame, model: PieceModel, keep: list[str] | None = None) -> DataFrame:
    """Add piece_ids, n_pieces and round_trip (decoding the ids gives the text back) of `text`.

    A null text has null ids and count and no round trip; an empty text has no pieces.
    """

    def make():
        encode, decode = make_encoder(model), make_decoder(model)

        def run(texts: pa.Array) -> list:
            rows = texts.to_pylist()
            ids = [encode(t) if t is not None else [] for t in rows]
            same = [decode(x) == t if t is not None else None for x, t in zip(ids, rows)]
            found = list_array(ids)
            if texts.null_count:
                found = pa.array([None if t is None else x for x, t in zip(ids, rows)], pa.list_(pa.int32()))
            return [found, [len(x) if t is not None else None for x, t in zip(ids, rows)], same]

        return run

    return append_columns(docs, ["text"], "piece_ids array<int>, n_pieces int, round_trip boolean", make, keep)


def decode_pieces(encoded: DataFrame, model: PieceModel, keep: list[str] | None = None) -> DataFrame:
    """Add `decoded`, the text of `piece_ids`; null ids give null."""

    def make():
        decode = make_decoder(model)
        return lambda ids: [[None if x is None else decode(x) for x in ids.to_pylist()]]

    return append_columns(encoded, ["piece_ids"], "decoded string", make, keep)
