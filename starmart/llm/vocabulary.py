"""An existing SentencePiece vocabulary as plain Python data that tasks can share."""

from __future__ import annotations

from typing import NamedTuple

import sentencepiece
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
# Pieces that a vocabulary marks as unwanted have scores far below all others; this is low enough.
_UNWANTED = -1e6


class Vocabulary(NamedTuple):
    """``scores`` maps each ordinary piece to its number and score; ``single`` gives a byte's piece.

    ``texts`` holds the bytes that each piece stands for, and ``unknown`` the
    score of a character that is no piece and is spelled in bytes instead.
    ``unigram`` is the same vocabulary as a serialised SentencePiece model that
    picks the segmentation with the highest sum of scores.
    """

    scores: dict[str, tuple[int, float]]
    single: list[int]
    texts: list[bytes]
    unknown: float
    longest: int
    unigram: bytes


def read_vocabulary(path: str) -> Vocabulary:
    """Read a ``.model`` file with byte pieces. Pieces may hold a space only at their start."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    unigram = sentencepiece_model_pb2.ModelProto.FromString(model.serialized_model_proto())
    unigram.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.UNIGRAM
    scores, single, texts = {}, [0] * 256, []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            single[int(piece[1:-1], 16)] = i
            texts.append(bytes([int(piece[1:-1], 16)]))
        elif model.is_control(i) or model.is_unknown(i):
            texts.append(b"")
        else:
            unigram.pieces[i].score = max(model.get_score(i), _UNWANTED)
            scores[piece] = (i, unigram.pieces[i].score)
            texts.append(piece.replace(SPACE, " ").encode())
    if any(SPACE in piece.lstrip(SPACE) for piece in scores):
        raise ValueError(f"{path} has pieces that reach over a space")
    # SentencePiece scores an unknown character ten below the lowest piece.
    unknown = min(s for _, s in scores.values()) - 10
    return Vocabulary(scores, single, texts, unknown, max(map(len, scores)), unigram.SerializeToString())
