"""Token counts of texts under a trained SentencePiece model."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE_PIECE = "▁"

# Longer texts are split, and texts are encoded together up to this many bytes.
PIECE_CHARS, BATCH_BYTES = 16_000, 1 << 20

# A space between two other characters: no token of the model reaches over it.
_BOUNDARY = re.compile(f"(?<=[^ {SPACE_PIECE}]) (?=[^ {SPACE_PIECE}])")


def splits_at_spaces(processor) -> bool:
    """Whether a text may be encoded word by word: spaces only ever begin a token."""
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    return not any(SPACE_PIECE in p.lstrip(SPACE_PIECE) for p in pieces) and (
        processor.encode("a b") == processor.encode("a") + processor.encode("b")
    )


def safe_pieces(text: str, most_chars: int) -> Iterator[str]:
    """Cut a text at spaces that no token crosses.

    The space at a cut is left out, as the model itself puts one before every piece it encodes. A
    text without such a space stays whole.
    """
    start = 0
    while len(text) - start > most_chars and (cut := _BOUNDARY.search(text, start + most_chars)):
        yield text[start : cut.start()]
        start = cut.end()
    yield text[start:]


def _lengths(processor, texts: Iterator[str], most_chars: int) -> list[int]:
    counts, pieces, owners, size = [], [], [], 0

    def flush() -> None:
        for owner, ids in zip(owners, processor.encode(pieces, num_threads=1)):
            counts[owner] += len(ids)
        pieces.clear()
        owners.clear()

    for text in texts:
        counts.append(0)
        for piece in safe_pieces(text or "", most_chars):
            pieces.append(piece)
            owners.append(len(counts) - 1)
            size += len(piece)
            if size >= BATCH_BYTES:
                flush()
                size = 0
    flush()
    return counts


def count_tokens(docs: DataFrame, model_file: str | None = None, limit: int = 4096) -> DataFrame:
    """Count the tokens of every whole text: ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``.

    ``model_file`` is a SentencePiece model on the submitting machine, by default
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names; its bytes travel to the executors.
    Counts are those of the library without begin or end tokens. Null texts count as empty. Rows are
    returned as they come, repeated or without a ``doc_id`` too; other columns are ignored.
    """
    import sentencepiece

    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    splits = splits_at_spaces(sentencepiece.SentencePieceProcessor(model_proto=model))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        for batch in batches:
            texts = batch.column("text")
            most_chars = PIECE_CHARS if splits else texts.nbytes + 1
            counts = _lengths(processor, (t.as_py() for t in texts), most_chars)
            sizes = pc.binary_length(texts).fill_null(0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), sizes, pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, n_bytes long, n_tokens long"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
