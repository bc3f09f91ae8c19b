"""Count the tokens of whole texts without keeping any ids.

Texts are read in batches of nearly equal bytes and cut at places that no token spans, so a very long text
is no longer unit of work than a short one. Each unit goes to the tokenizers library once, in batches,
and only its length is kept; a text's count is the sum of its units' lengths. Special tokens written out
in a text count as one token each, as the library reads them by default.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.corpus import kept, read_documents, texts
from tickline.llm.text_units import balanced_blocks, sums_by_row, text_units

TOKEN_LIMIT = 1024
#: Units whose lengths a worker keeps, about 250 MB; beyond it, it starts anew.
REMEMBERED_UNITS = 1_500_000
UNITS_AT_ONCE = 10_000


class UnitLengths(dict):
    """Token counts of the units met so far."""

    def __init__(self, vocabulary: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def of(self, units: list[str]) -> np.ndarray:
        """Each unit's number of tokens."""
        if len(self) >= REMEMBERED_UNITS:
            self.clear()
        new = [u for u in units if u not in self]
        for i in range(0, len(new), UNITS_AT_ONCE):
            some = new[i : i + UNITS_AT_ONCE]
            self.update(zip(some, map(len, self._tokenizer.encode_batch_fast(some, add_special_tokens=False))))
        return np.fromiter(map(self.__getitem__, units), np.int64, len(units))


def token_counts(documents: DataFrame, vocabulary: str) -> DataFrame:
    """One row per document: doc_id, n_bytes in UTF-8 and n_tokens.

    Null text counts as empty and has no tokens; repeated rows and null doc_ids are counted like others.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = kept(f"unit lengths of {vocabulary}", lambda: UnitLengths(vocabulary))
        for batch in batches:
            for rows in balanced_blocks(batch["text"]):
                text = batch["text"][rows]
                units, first = text_units(text)
                tokens = sums_by_row(lengths.of(units.dictionary.to_pylist())[units.indices], first)
                columns = [batch["doc_id"][rows], pc.binary_length(text).cast(pa.int64()), pa.array(tokens)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    return texts(documents).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def byte_vocabulary(tokenizer_dir: str | None = None) -> str:
    """Path of the byte-level vocabulary in a folder of public tokenizers (default: TOKENIZER_DIR)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def counted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document of a corpus folder, and whether it has more than 1024."""
    counts = token_counts(read_documents(spark, folder), byte_vocabulary())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
