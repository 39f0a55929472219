"""Store a tokenised corpus as Parquet files that support selective reads during training.

``documents/`` holds one row per document, sorted by ``doc_id`` across its files, with the token ids
in an array column. Row groups and pages are small and every page has min/max statistics, so filters
on ``doc_id`` or a token range skip non-matching pages, and queries on lengths never read the ids.
``parts/`` holds each partition's start offset in the token stream. It is written last, so the
output of an interrupted job cannot be mistaken for a complete dataset.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from tallyard.llm.frames import broadcast_model
from tallyard.llm.kernels.arrays import list_lengths, lengths_to_offsets
from tallyard.llm.kernels.token_encoder import TokenEncoder, CachedWordEncoder
from tallyard.llm.kernels.words import chunk_texts

_RESERVED_COLUMNS = {"doc_id", "text", "part", "offset", "start", "n_tokens", "ids"}
_CHUNK_BYTES = 2**21


@dataclass(frozen=True)
class TokenLayout:
    """Parquet layout. Use ``dictionary`` for natural text, ``delta`` for slowly increasing ids."""

    encoding: str = "dictionary"
    row_group_bytes: int = 2**25
    page_bytes: int = 2**18
    # Filters use the narrow columns, whose pages would otherwise hold thousands of documents.
    page_documents: int = 64

    def writer_options(self) -> dict[str, object]:
        """Return the Parquet writer options. With dictionaries disabled, v2 uses delta encoding."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"The encoding is dictionary or delta, not {self.encoding}."
            )
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": self.encoding == "dictionary",
            "parquet.dictionary.page.size": 2**22,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            # Each row is a whole document, so check the page size every few rows.
            "parquet.page.size.row.check.min": 4,
            "parquet.page.size.row.check.max": 64,
        }


@dataclass(frozen=True)
class TokenFiles:
    """Reader for the token files under ``folder``."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Return all documents with ``start``, their global offset in the token stream."""
        return self._positioned(self._rows())

    def between(self, start: int, end: int) -> DataFrame:
        """Return the token ids in the global range ``[start, end)``, one row per document."""
        overlaps = (col("first") < end) & (col("first") + col("n_tokens") > start)
        bounds = struct("part", "first", "longest")
        low, high = (
            self._parts().filter(overlaps).agg(F.min(bounds), F.max(bounds)).first()
        )
        predicate = lit(False)
        if low is not None and start < end:
            part, offset = col("part"), col("offset")
            predicate = (
                part.between(low.part, high.part)
                & ((part > low.part) | (offset > start - low.first - low.longest))
                & ((part < high.part) | (offset < end - high.first))
            )
        slice_start = greatest("start", lit(start))
        length = least(col("start") + col("n_tokens"), lit(end)) - slice_start
        ids = F.slice(
            "ids", (slice_start - col("start") + 1).cast("int"), length.cast("int")
        )
        overlapping = self._positioned(self._rows().filter(predicate)).filter(
            length > 0
        )
        return overlapping.withColumns(
            {"start": slice_start, "n_tokens": length, "ids": ids}
        )

    def _rows(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/documents")

    def _parts(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/parts")

    def _positioned(self, df: DataFrame) -> DataFrame:
        # The parts table has one row per write task, so it is small enough to broadcast.
        joined = df.join(
            broadcast(self._parts().selectExpr("part", "first AS start")), "part"
        )
        return joined.withColumn("start", col("start") + col("offset")).drop(
            "part", "offset"
        )


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    wordwise: bool = False,
    metadata: Sequence[str] = (),
    layout: TokenLayout = TokenLayout(),
) -> TokenFiles:
    """Tokenise each full ``text``, append ``eos_id``, and write the ids to the new ``folder``.

    The ``metadata`` columns are stored too; all others are ignored. ``wordwise`` gives the same
    ids much faster, but only for tokenizers that drop whitespace. A null or empty text encodes to
    just ``eos_id``. Duplicate rows are kept; ties on ``doc_id`` are broken by a hash of the text
    and nulls sort last. Empty input produces files with no rows.
    """
    if conflicts := _RESERVED_COLUMNS & {name.lower() for name in metadata}:
        raise ValueError(
            f"Rename the metadata columns {sorted(conflicts)}: the files use those."
        )
    spark = documents.sparkSession
    encoder = (CachedWordEncoder if wordwise else TokenEncoder)(
        Tokenizer.from_file(tokenizer_file)
    )
    # Python workers reuse broadcast values, so the encoder's word cache persists across tasks.
    bc_encoder = broadcast_model(spark, encoder)

    def encode_batches(batches):
        position = 0
        for batch in batches:
            for rows in (
                batch[chunk] for chunk in chunk_texts(batch["text"], _CHUNK_BYTES)
            ):
                ids = bc_encoder.value.encode(rows["text"], eos_id)
                offsets = position + lengths_to_offsets(list_lengths(ids))
                position = offsets[-1]
                token_cols = {
                    "offset": offsets[:-1],
                    "n_tokens": list_lengths(ids),
                    "ids": ids,
                }
                passthrough = {
                    name: rows[name] for name in rows.column_names if name != "text"
                }
                yield pa.record_batch(passthrough | token_cols)

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    ordered = (
        documents.select("doc_id", "text", *metadata)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", spark_partition_id())
    )
    token_col_types = {"offset": "long", "n_tokens": "long", "ids": "array<int>"}
    typed_nulls = {
        name: lit(None).cast(dtype) for name, dtype in token_col_types.items()
    }
    encoded = ordered.mapInArrow(
        encode_batches, ordered.drop("text").withColumns(typed_nulls).schema
    )
    encoded.write.options(**layout.writer_options()).parquet(f"{folder}/documents")
    _compute_part_offsets(spark.read.parquet(f"{folder}/documents")).write.parquet(
        f"{folder}/parts"
    )
    return TokenFiles(spark, folder)


def _compute_part_offsets(df: DataFrame) -> DataFrame:
    parts = df.groupBy("part").agg(
        count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("n_tokens").alias("longest"),
    )
    running_total = F.sum("n_tokens").over(Window.orderBy("part"))
    return parts.withColumn("first", running_total - col("n_tokens"))
