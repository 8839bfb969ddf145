"""Load a SentencePiece vocabulary and find the boundaries where text can be safely split."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from worktrail.llm.arrays import RaggedArray
from worktrail.llm.words import Words, byte_pairs

SPACE_MARK = "▁"

_Kind = ModelProto.SentencePiece


class PieceModel:
    """A BPE or unigram model with byte fallback. ``SPACE_MARK`` is stored as a plain space.

    ``ids`` and ``ranks`` contain only the pieces that can match text. Rank 0 has the best score,
    and tied scores share a rank. ``surfaces`` maps each id to its decoded bytes.
    """

    def __init__(self, path: str):
        model_bytes = Path(path).read_bytes()
        proto = ModelProto.FromString(model_bytes)
        trainer_spec = proto.trainer_spec
        normalizer_spec = proto.normalizer_spec
        self.is_bpe = trainer_spec.model_type == TrainerSpec.BPE
        self.adds_space = normalizer_spec.add_dummy_prefix
        self.unknown_id = trainer_spec.unk_id
        self.scores = np.array([piece.score for piece in proto.pieces])
        self.ids: dict[str, int] = {}
        self.byte_ids = np.zeros(256, np.int32)
        self.surfaces = [b""] * len(proto.pieces)
        self.surfaces[self.unknown_id] = trainer_spec.unk_surface.encode()
        for piece_id, piece in enumerate(proto.pieces):
            if piece.type == _Kind.NORMAL:
                text = piece.piece.replace(SPACE_MARK, " ")
                self.ids[text], self.surfaces[piece_id] = piece_id, text.encode()
            elif piece.type == _Kind.BYTE:
                byte = int(piece.piece[1:-1], 16)
                self.byte_ids[byte], self.surfaces[piece_id] = piece_id, bytes([byte])
        self._require_supported(proto)
        ranks = np.unique(-self.scores, return_inverse=True)[1].tolist()
        self.ranks = {text: ranks[piece_id] for text, piece_id in self.ids.items()}
        needs_normalizer = (
            normalizer_spec.precompiled_charsmap
            or normalizer_spec.remove_extra_whitespaces
        )
        self._normalizer = (
            SentencePieceProcessor(model_proto=model_bytes)
            if needs_normalizer
            else None
        )
        self._cuts = self._cut_table()

    def _require_supported(self, proto: ModelProto) -> None:
        trainer_spec = proto.trainer_spec
        piece_types = {piece.type for piece in proto.pieces}
        requirements = {
            "the type BPE or unigram": self.is_bpe
            or trainer_spec.model_type == TrainerSpec.UNIGRAM,
            "byte fallback": trainer_spec.byte_fallback,
            "space marks in front of words": not trainer_spec.treat_whitespace_as_suffix,
            "no user-defined or unused pieces": not piece_types
            & {_Kind.USER_DEFINED, _Kind.UNUSED},
            "a piece for each character it uses": set("".join(self.ids))
            <= self.ids.keys(),
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"the model must have {' and '.join(unmet)}")

    def _cut_table(self) -> np.ndarray:
        """Build a lookup table marking byte pairs that never occur within a piece or character."""
        can_split = (np.arange(1 << 16) & 0xC0) != 0x80
        piece_bytes = b"\xff".join(
            self.surfaces[piece_id] for piece_id in self.ids.values()
        )
        can_split[byte_pairs(np.frombuffer(piece_bytes, np.uint8))] = False
        return can_split

    def _normalized(self, texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        if self._normalizer is not None:
            texts = pa.array(
                map(self._normalizer.normalize, texts.to_pylist()), texts.type
            )
        elif self.adds_space:
            prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        return pc.replace_substring_regex(texts, SPACE_MARK, " ")

    def chunks(self, texts: pa.Array) -> Words:
        """Normalise the texts and split them at boundaries that no piece can span.

        Tokenising the chunks independently gives the same result as tokenising the full text.
        """
        return Words.cut(RaggedArray.of_bytes(self._normalized(texts)), self._cuts)
