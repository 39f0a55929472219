"""Tests for token files, checked against the reference tokenizer and read back with PyArrow."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tallyard.llm import queries
from tallyard.llm.kernels import token_encoder
from tallyard.llm.token_files import TokenLayout, write_token_files
from tests.llm.corpus import documents, edge_case_rows, random_text
from tests.support.sessions import create_isolated_session

TEXT_FRAGMENTS = [
    *"aZé ½^'s\t\n\x0b\x1c\x85\xa0\u0301Σİ🙂7.",
    "<|endoftext|>",
    "long" * 6,
    "\x00" * 24,
]
TEXT_FRAGMENTS += ["<|Endoftext|>", " The", "J\u030c", "!?"]


def tokenizer_file(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encoded():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module")
def encoder():
    return token_encoder.CachedWordEncoder(Tokenizer.from_file(tokenizer_file()))


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_cached_word_encoder_matches_tokenizer(encoder, encoded, texts):
    for _ in ("new", "remembered"):
        assert encoder.encode(pa.array(texts), 2).to_pylist() == [*map(encoded, texts)]


def test_cache_collisions_do_not_corrupt_token_ids(encoded, monkeypatch):
    monkeypatch.setattr(token_encoder, "_SLOTS", 4)
    small_cache_encoder = token_encoder.CachedWordEncoder(
        Tokenizer.from_file(tokenizer_file())
    )
    for text in (random_text(seed, 30, vocabulary=20) for seed in range(5)):
        assert small_cache_encoder.encode(pa.array([text]), 2).to_pylist() == [
            encoded(text)
        ]


@pytest.mark.parametrize("change", ["none", "decomposed accents", "added word"])
def test_bpe_fast_path_skips_only_no_op_steps(change):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    text = "plain àßÿí µ a÷b unzzzqly Été"
    if change == "decomposed accents":
        tokenizer.normalizer = normalizers.Sequence(
            [normalizers.NFD(), normalizers.Lowercase()]
        )
    if change == "added word":
        tokenizer.add_tokens(["zzzq"])
    assert (token_encoder._build_bpe_only_encoder(tokenizer) is None) == (
        change != "none"
    )
    token_ids = token_encoder.CachedWordEncoder(tokenizer).encode(pa.array([text]), 2)
    assert token_ids.to_pylist() == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
    ]


def test_cached_word_encoder_rejects_whitespace_preserving_tokenizer():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    with pytest.raises(ValueError, match="white space"):
        token_encoder.CachedWordEncoder(tokenizer)
    token_ids = (
        token_encoder.TokenEncoder(tokenizer).encode(pa.array(["a  b\n"]), 2)[0].as_py()
    )
    assert tokenizer.decode(token_ids[:-1]) == "a  b\n"


def test_sample_export_has_correct_offsets_and_checksums(
    spark, sample_dir, sample_documents, encoded
):
    tokens_by_doc = {
        doc_id: encoded(text) for doc_id, text, _ in sorted(sample_documents)
    }
    offsets = accumulate(map(len, tokens_by_doc.values()), initial=0)
    assert sorted(map(tuple, queries.token_export(spark, sample_dir).collect())) == [
        (doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for (doc_id, token_ids), start in zip(tokens_by_doc.items(), offsets)
    ]


def test_edge_case_rows_form_contiguous_stream_supporting_range_reads(
    large, tmp_path, encoded
):
    docs_df = documents(large, edge_case_rows(), clashing=True)
    files = write_token_files(
        docs_df, str(tmp_path), tokenizer_file(), 2, True, ["source"]
    )
    rows = files.documents().orderBy("start").collect()
    assert Counter((row.doc_id, row.source, *row.ids) for row in rows) == Counter(
        (doc_id, source, *encoded(text)) for doc_id, text, source in edge_case_rows()
    )
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == [*sorted(doc_ids[:-2]), None, None]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]

    stream = [token for row in rows for token in row.ids]
    for start, end in [(0, 1), (3, 900), (len(stream) - 700, len(stream) + 9), (5, 5)]:
        chunks = files.between(start, end).orderBy("start").collect()
        assert [token for chunk in chunks for token in chunk.ids] == stream[start:end]


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_files_have_configured_encoding_row_groups_and_page_indexes(
    spark, tmp_path, sample_documents, encoding, stored_as
):
    layout = TokenLayout(encoding, row_group_bytes=2**16, page_bytes=2**12)
    docs_df = documents(spark, sample_documents[:300])
    write_token_files(docs_df, str(tmp_path), tokenizer_file(), 2, layout=layout)
    parquet_file = pq.ParquetFile(min((tmp_path / "documents").glob("*.parquet")))
    row_group = parquet_file.metadata.row_group(0)
    columns = [row_group.column(i) for i in range(row_group.num_columns)]
    assert parquet_file.num_row_groups > 2 and stored_as in columns[-1].encodings
    assert all(
        column.has_column_index and column.has_offset_index for column in columns
    )
    doc_ids = parquet_file.read(["doc_id"])["doc_id"].to_pylist()
    assert doc_ids == sorted(doc_ids)


def test_range_read_skips_pages_and_length_query_prunes_ids_column(
    spark, tmp_path, capsys
):
    session = create_isolated_session(spark, {"spark.sql.adaptive.enabled": "false"})
    docs_df = documents(
        session, [(doc_id, random_text(doc_id, 100)) for doc_id in range(2000)]
    )
    layout = TokenLayout(page_bytes=2**12)
    files = write_token_files(
        docs_df, str(tmp_path), tokenizer_file(), 2, True, layout=layout
    )

    range_df = files.between(100_000, 100_010)
    assert sum(row.n_tokens for row in range_df.collect()) == 10
    scan = range_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 2 * layout.page_documents
    files.documents().select("doc_id", "start", "n_tokens").explain()
    assert (
        "ids"
        not in re.findall(r"FileScan parquet \[(.*?)]", capsys.readouterr().out)[0]
    )


def test_empty_table_and_conflicting_metadata_column(spark, tmp_path):
    docs_df = documents(spark, [], clashing=True)
    with pytest.raises(ValueError, match="offset"):
        write_token_files(
            docs_df, str(tmp_path), tokenizer_file(), 2, metadata=["offset"]
        )
    files = write_token_files(docs_df, str(tmp_path), tokenizer_file(), 2)
    assert files.documents().count() == files.between(0, 9).count() == 0
