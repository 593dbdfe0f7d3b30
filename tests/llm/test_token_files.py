import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from modelkiln.llm import queries, stream_vbyte, tokenizing, word_memory
from modelkiln.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import EDGE_CASE_DOCS, make_docs_df, read_docs
from tests.support import assert_rows_equal, to_records

BYTE_LEVEL_TOKENIZER_FILE = "byte_bpe_50k.json"


def reference_encoder(name):
    tokenizer = Tokenizer.from_file(queries.get_vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_stream_vbyte_control_and_data_layout():
    control, data = stream_vbyte.pack(np.array([1, 256, 65536, 2**32 - 1, 255]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [1, 0, 1, 0, 0, 1, 255, 255, 255, 255, 255, 0, 0, 0]
    with pytest.raises(ValueError, match="do not match"):
        stream_vbyte.unpack(control, data[:-1], 5)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 2**32 - 1)))
def test_stream_vbyte_round_trips_uint32_values(values):
    packed = stream_vbyte.pack(np.array(values, np.uint32))
    assert stream_vbyte.unpack(*packed, len(values)).tolist() == values


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(word_memory, "_REMEMBERED_BYTES", 500)
    encoder = tokenizing.TextEncoder(queries.get_vocabulary_path(name))
    reference_encode = reference_encoder(name)
    fragments = [
        " ",
        " ",
        "\n",
        " ",
        " ",
        "a",
        "'s",
        "'",
        "1",
        ".",
        "é",
        "<|endoftext|>",
    ]

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(st.lists(st.lists(st.sampled_from(fragments)).map("".join), min_size=1))
    def assert_matches_reference(texts):
        token_ids = encoder.encode(pa.array(["left out", *texts])[1:])
        assert token_ids.to_pylist() == list(map(reference_encode, texts))

    assert_matches_reference()


def test_query_matches_reference_tokenizer(spark, tiny):
    encode = reference_encoder(BYTE_LEVEL_TOKENIZER_FILE)
    expected = []
    start = 0
    for doc_id, text in sorted(read_docs(tiny)):
        token_ids = np.array([*encode(text), 2], "<u4")
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert_rows_equal(queries.token_file_contents(spark, tiny), expected)


@pytest.mark.parametrize("docs", [EDGE_CASE_DOCS, []], ids=["odd", "empty"])
def test_rows_are_read_back_in_order(spark, tmp_path, docs):
    output_dir = tmp_path / "a corpus"
    eos_id = 70_000
    encode = reference_encoder(BYTE_LEVEL_TOKENIZER_FILE)
    vocabulary_path = queries.get_vocabulary_path(BYTE_LEVEL_TOKENIZER_FILE)
    write_token_files(
        make_docs_df(spark, docs), str(output_dir), vocabulary_path, eos_id
    )
    (output_dir / "tokens").mkdir(exist_ok=True)
    (output_dir / "tokens/left-by-a-lost-task.tok").write_bytes(b"KILN")

    rows = to_records(read_token_files(spark, str(output_dir)).orderBy("start"))
    expected = [(doc_id, [*encode(text), eos_id]) for doc_id, text in docs]
    assert_rows_equal([(row["doc_id"], row["ids"]) for row in rows], expected)
    doc_ids = [-np.inf if row["doc_id"] is None else row["doc_id"] for row in rows]
    assert doc_ids == sorted(doc_ids)
    end_offsets = np.cumsum([len(row["ids"]) for row in rows]).tolist()
    assert [row["start"] + row["n_tokens"] for row in rows] == end_offsets

    counts = Counter(token for _, token_ids in expected for token in token_ids)
    ranks = pq.read_table(output_dir / "ranks").sort_by("rank")
    assert ranks["id"].to_pylist() == sorted(
        counts, key=lambda token: (-counts[token], token)
    )
