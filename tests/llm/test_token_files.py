"""Exact round-trip tests for token files, against `tokenizers` and a standard Zstandard reader."""

import io
import pickle
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import WhitespaceSplit

from pricetrail.errors import ConcurrentWriteError, MissingSourceError
from pricetrail.llm import queries
from pricetrail.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from pricetrail.llm.token_files import read_token_files, write_token_files
from pricetrail.llm.word_encoder import WordEncoder
from tests.llm.texts import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    assert_same_rows,
    write_data_dir,
    documents,
    build_edge_case_rows,
    table,
)

DOCUMENTS = {5: [1, 2, 70_000], 9: [], 12: list(range(300)), None: [7]}


def build_small_token_file() -> bytearray:
    sink = pa.BufferOutputStream()
    writer = FrameWriter(sink, 4, 3)
    for doc_id, ids in DOCUMENTS.items():
        writer.add(doc_id, np.array(ids))
    writer.finish()
    return bytearray(sink.getvalue())


@pytest.mark.parametrize("file", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding(file):
    encoder = pickle.loads(pickle.dumps(WordEncoder(file)))
    tokenizer = Tokenizer.from_file(file)
    characters = (
        " \n\r\t\x1c\x85\xa0\N{EM SPACE}\N{COMBINING ACUTE ACCENT}Σé.1a'=|\u0338\ufdd0"
    )
    fragments = st.sampled_from([*characters, "'s", "'R", "e", "<|endoftext|>"])

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.lists(fragments | st.text(max_size=2)).map("".join),
            min_size=1,
            max_size=3,
        )
    )
    def check(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected

    check()


@pytest.mark.parametrize("pre_tokenizer", [None, WhitespaceSplit()])
def test_preserves_tokens_spanning_word_and_punctuation(tmp_path, pre_tokenizer):
    tokenizer = Tokenizer(BPE({"x": 0, "!": 1, "x!": 2}, [("x", "!")]))
    tokenizer.pre_tokenizer = pre_tokenizer
    tokenizer.save(f"{tmp_path}/tokenizer.json")
    encoder = WordEncoder(f"{tmp_path}/tokenizer.json")
    assert encoder.encode(pa.array(["x! !x", ""])).to_pylist() == [[2, 1, 0], []]


def test_standard_zstd_reader_returns_raw_token_ids():
    source = io.BytesIO(build_small_token_file())
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(source, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u4").tolist() == sum(DOCUMENTS.values(), [])


def test_detects_corruption_only_in_frames_that_are_read():
    # Deliberately corrupt the first token ID of the first document.
    corrupted = build_small_token_file()
    corrupted[corrupted.index(b"\x01\x00\x00\x00\x02")] = 3
    reader = FrameReader(pa.BufferReader(corrupted))
    assert reader.doc_ids.to_pylist() == list(DOCUMENTS)
    assert [ids.tolist() for ids in reader.read(np.array([1, 3]))] == [[], [7]]
    with pytest.raises(CorruptFileError, match="checksum"):
        list(reader.read(np.array([0])))
    for truncated in (corrupted[:-1], corrupted[1:], b""):
        with pytest.raises(CorruptFileError):
            FrameReader(pa.BufferReader(truncated))


def test_edge_case_documents_are_stored_in_order_and_readable_by_id(spark, tmp_path):
    rows = build_edge_case_rows()[::-1]
    output_dir = tmp_path / "token files"
    data_dir = write_data_dir(tmp_path, documents=table(rows))
    result = queries.seekable_token_files(spark, data_dir, str(output_dir))
    stored = result.orderBy("start").collect()

    tokenizer = Tokenizer.from_file(WORD_TOKENIZER)
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    token_rows = [
        (doc_id, [*encoding.ids, 1]) for (doc_id, _), encoding in zip(rows, encodings)
    ]
    expected = [
        (doc_id, len(ids), crc32(np.array(ids, "<u4"))) for doc_id, ids in token_rows
    ]
    assert_same_rows(result.drop("start"), expected)
    assert [row.doc_id for row in stored] == [
        *sorted(k for k, _ in rows if k is not None),
        None,
    ]
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([row.n_tokens for row in stored[:-1]]),
    ]

    (output_dir / "frames" / "part-000000-of-a-lost-executor.zst").write_bytes(
        b"unfinished"
    )
    subset_df = read_token_files(spark, str(output_dir), [3, 5, 1_000])
    assert_same_rows(
        subset_df.select("doc_id", "ids"),
        [row for row in token_rows if row[0] in (3, 5)],
    )
    assert_same_rows(
        subset_df.select("start"), [(r.start,) for r in stored if r.doc_id in (3, 5)]
    )


def test_writes_empty_corpus_and_rejects_second_write(spark, tmp_path):
    path = str(tmp_path / "files")
    empty_df = documents(spark, [], "origin", "start")
    with pytest.raises(MissingSourceError):
        read_token_files(spark, path)
    write_token_files(empty_df, WORD_TOKENIZER, 1, path)
    assert read_token_files(spark, path).collect() == []
    with pytest.raises(ConcurrentWriteError):
        write_token_files(empty_df, WORD_TOKENIZER, 1, path)
