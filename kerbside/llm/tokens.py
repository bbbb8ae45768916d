"""SentencePiece models on the ``tokenizers`` library: encoding and decoding in batches."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

SPACE = "▁"               # stands for a space inside pieces
THREADS = 2                    # per Python worker
BATCH_CHARS = 1 << 17          # texts encoded at once
UNIGRAM, BPE = 1, 2


def _merges(scores: dict[str, float]) -> list[tuple[str, str]]:
    """Pairs of pieces that join to a piece, in the order in which a BPE model joins them."""
    order = {piece: i for i, piece in enumerate(scores)}
    # Of equal scores the longest piece comes first: a run of spaces then grows from the left.
    pairs = [(-scores[piece], -len(piece), order[piece[:i]], order[piece[i:]], piece[:i], piece[i:])
             for piece in scores for i in range(1, len(piece)) if piece[:i] in scores and piece[i:] in scores]
    return [pair[4:] for pair in sorted(pairs)]


def build_tokenizer(model: bytes) -> Tokenizer:
    """The tokenizer that a serialised SentencePiece model (unigram or BPE) describes."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    spec, trainer, kinds = proto.normalizer_spec, proto.trainer_spec, proto.SentencePiece
    unknown = next((i for i, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN), None)
    if trainer.model_type == UNIGRAM:
        core = models.Unigram([(p.piece, p.score) for p in proto.pieces], unknown, trainer.byte_fallback)
    elif trainer.model_type == BPE:
        normal = {p.piece: p.score for p in proto.pieces if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
        core = models.BPE({p.piece: i for i, p in enumerate(proto.pieces)}, _merges(normal), fuse_unk=True,
                          unk_token=proto.pieces[unknown].piece, byte_fallback=trainer.byte_fallback, ignore_merges=False,
                          cache_capacity=0)  # no word is encoded twice in a row
    else:
        raise ValueError(f"model type {trainer.model_type} is neither unigram nor BPE")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(spec.precompiled_charsmap)] if spec.precompiled_charsmap else []
    if spec.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(SPACE)] if spec.add_dummy_prefix else []
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    tokenizer.decoder = decoders.Sequence([
        decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(),
        *([decoders.Strip(" ", 1, 0)] if spec.add_dummy_prefix else [])])
    return tokenizer


class Encoder:
    """Encodes and decodes whole texts in multithreaded batches, and compares the ids with the SentencePiece library's."""

    def __init__(self, model: bytes, threads: int = THREADS):
        os.environ.update(TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(threads))
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.tokenizer, self.original = build_tokenizer(model), SentencePieceProcessor(model_proto=model)
        self.threads = threads
        self.prefix = bool(proto.normalizer_spec.add_dummy_prefix)
        # What each id stands for, as UTF-8: a character may be spread over several byte pieces.
        self.pieces = [bytes([int(p.piece[3:-1], 16)]) if p.type == proto.SentencePiece.BYTE else p.piece.replace(SPACE, " ").encode()
                       for p in proto.pieces]

    def decode(self, ids: list[int]) -> str:
        """The text of a document's own ids."""
        text = b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text[:1] == " " else text

    def encode_batch(self, texts: list[str]) -> Iterator[tuple[np.ndarray, str, bool]]:
        """Per text its token ids, the text decoded from them, and whether SentencePiece agrees."""
        start = 0
        while start < len(texts):
            end, chars = start + 1, len(texts[start])
            while end < len(texts) and chars + len(texts[end]) <= BATCH_CHARS:
                chars, end = chars + len(texts[end]), end + 1
            batch = texts[start:end]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)]
            for ids, original in zip(found, self.original.encode(batch, num_threads=self.threads)):
                yield np.array(ids, np.int32), self.decode(ids), ids == original
            start = end


@lru_cache(maxsize=2)
def encoder(model: bytes, threads: int = THREADS) -> Encoder:
    """One encoder per worker and model."""
    return Encoder(model, threads)


def tokenized(docs: DataFrame, model_file: str, threads: int = THREADS) -> DataFrame:
    """``doc_id``, ``token_ids``, ``n_tokens``, ``decoded`` (text), ``round_trip`` and ``parity`` of every row.

    ``round_trip`` says that decoding gives the text back, ``parity`` that the SentencePiece library
    gives the same ids for the whole text. Null and empty texts have no tokens; rows that repeat are encoded
    again, and an empty table gives an empty table. The model (``model_file``, on the
    submitting machine) travels with the tasks.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "token_ids", "n_tokens", "decoded", "round_trip", "parity"]
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            found = list(encoder(model, threads).encode_batch(texts))
            ids, decoded = [f[0] for f in found], [f[1] for f in found]
            counts = np.array([len(i) for i in ids], np.int32)
            ends = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
            values = np.concatenate([np.empty(0, np.int32), *ids])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(values)), pa.array(counts),
                pa.array(decoded, pa.string()), pa.array([a == b for a, b in zip(decoded, texts)], pa.bool_()),
                pa.array([f[2] for f in found], pa.bool_())], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, token_ids array<int>, n_tokens int, decoded string, round_trip boolean, parity boolean")
