"""Exact token counting that runs BPE merges only on pre-tokens that are not already a single token."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wavepool.llm.blocks import sanitize_text, with_block_columns
from wavepool.llm.bpe import BLOCK_BYTES, ByteBpe
from wavepool.llm.texts import Texts


def count_tokens(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``n_whole_tokens``, the number of tokens counted without BPE merges.

    No special tokens are added, and a special token's string inside a text counts as one token. Null or
    empty texts have zero tokens, and long texts are not truncated. Rows are processed independently, so
    there is no shuffle. Existing columns with these names are overwritten.
    """

    def count_batch(batch: pa.RecordBatch) -> dict:
        texts = Texts.of(batch["text"])
        n_tokens, n_whole_tokens = tokenizer.count(texts)
        return {
            "n_bytes": np.diff(texts.bounds),
            "n_tokens": n_tokens,
            "n_whole_tokens": n_whole_tokens,
        }

    schema = "n_bytes bigint, n_tokens bigint, n_whole_tokens bigint"
    return with_block_columns(docs, [sanitize_text()], count_batch, schema, BLOCK_BYTES)
