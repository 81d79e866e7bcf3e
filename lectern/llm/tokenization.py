"""Encode text to SentencePiece token ids and decode token ids back to text."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from lectern.llm.arrays import from_list_array, to_list_array
from lectern.llm.batches import Columns, add_columns
from lectern.llm.unigram import SPACE_MARKER, UnigramModel

DEFAULT_VOCABULARY = "piece_bpe_32k.model"
# Each distinct word is encoded once per chunk, so larger chunks avoid more repeated work.
ENCODING_CHUNK_BYTES = 1 << 21


def load_model(path: str | None = None) -> UnigramModel:
    """Load the vocabulary from a SentencePiece model file, by default from ``$TOKENIZER_DIR``.

    Unigram models store log probabilities, which are used directly. BPE models store merge ranks,
    which are converted to log probabilities using Zipf's law. BPE token ids are preserved, but
    the segmentation may differ from that produced by BPE merges.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    processor = SentencePieceProcessor(model_file=path)
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    ids = [
        i
        for i in range(len(processor))
        if not any(check(i) for check in special_checks)
    ]
    scores = np.array(processor.get_score(ids))
    if np.array_equal(scores, scores.round()):
        frequencies = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        scores = np.log(frequencies / frequencies.sum())
    byte_ids = processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
    return UnigramModel(
        pieces=dict(zip(ids, zip(processor.id_to_piece(ids), scores))),
        byte_ids=byte_ids if all(processor.is_byte(byte_ids)) else (),
        unknown_id=processor.unk_id(),
        size=len(processor),
        leading_space=processor.normalize("a").startswith(SPACE_MARKER),
    )


def encode(
    docs: DataFrame, model: UnigramModel, text_col: str = "text", verify: bool = False
) -> DataFrame:
    """Tokenize each text in full and add ``token_ids`` and ``n_tokens``, without a shuffle.

    With ``verify``, the ids are decoded in the same task and ``round_trip`` indicates whether the
    result matches the input. Null and empty texts produce no tokens. Rows are encoded
    independently, so duplicates are preserved and empty input returns an empty DataFrame.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def encode_batch(texts: pa.Array) -> Columns:
        ids, offsets = broadcast_model.value.encode(texts)
        columns = {
            "token_ids": to_list_array(ids, offsets),
            "n_tokens": np.diff(offsets),
        }
        if verify:
            columns["round_trip"] = pc.equal(
                broadcast_model.value.decode(ids, offsets), texts.fill_null("")
            )
        return columns

    schema = "token_ids array<int>, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )
    return add_columns(docs, encode_batch, [text_col], schema, ENCODING_CHUNK_BYTES)


def decode(
    df: DataFrame, model: UnigramModel, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``text`` column. Null and empty lists decode to an empty string.

    Space markers become spaces, and the leading space added by encoding is removed. Control
    symbols are dropped, null and unknown ids become ``UNKNOWN_TEXT``, and invalid UTF-8 becomes
    U+FFFD.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def decode_batch(id_lists: pa.Array) -> Columns:
        return {"text": broadcast_model.value.decode(*from_list_array(id_lists))}

    return add_columns(df, decode_batch, [token_ids_col], "text string")
