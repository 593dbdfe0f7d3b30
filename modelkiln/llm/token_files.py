"""Read and write a tokenized corpus as compact binary files.

Token ids are replaced by their frequency rank in the corpus, so that most fit in one byte, and the
ranks are encoded with Stream VByte. A corpus directory contains:

- ``ranks``: a Parquet table mapping each ``rank`` to its token ``id`` and ``count``;
- ``tokens/*.tok``: contiguous ranges of documents. Each file has the header defined below, one
  record per document, the control bytes and the data bytes. All numbers are little-endian;
- ``index``: a Parquet table listing each ``file`` with its ``n_docs``, ``n_tokens`` and ``start``
  offset in the corpus. It is written last. Unlisted files are orphans from failed task attempts.
"""

import struct
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkiln.llm import stream_vbyte
from modelkiln.llm.documents import text_or_empty
from modelkiln.llm.staging import sort_by_id, write_to_staging, broadcast_model, slices
from modelkiln.llm.tokenizing import TextEncoder
from modelkiln.operators.ordering import RunningAggregate, running
from modelkiln.sources.documents import qualify_location
from modelkiln.sources.files import file_system

_MAGIC = b"KILNTOK1"
# Header fields: magic bytes, document count and token count.
_HEADER_FORMAT = "<8sQQ"
_RECORD_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])

_RANKS_SCHEMA = "rank bigint, id bigint, count bigint"
_FILES_SCHEMA = "file string, mark bigint, n_docs bigint, n_tokens bigint"

_TEXT_BYTES_PER_BATCH = 2**22
_ID_BYTES_PER_FILE = 2**22


def _tokenize(
    docs: DataFrame, encoder: TextEncoder, end_id: int, id_type: np.dtype
) -> DataFrame:
    broadcast_encoder = broadcast_model(docs.sparkSession, encoder)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _TEXT_BYTES_PER_BATCH):
            encoded = broadcast_encoder.value.encode(batch["text"])
            ids = encoded.flatten().to_numpy()
            ends = encoded.offsets.to_numpy()[1:]
            terminated_ids = np.insert(ids.astype(id_type), ends, end_id)
            tokens_by_doc = np.split(
                terminated_ids, ends[:-1] + np.arange(1, len(ends))
            )
            packed = pa.array(
                [tokens.tobytes() for tokens in tokens_by_doc], pa.binary()
            )
            yield batch.drop_columns("text").append_column("ids", packed)

    sorted_df = sort_by_id(
        docs.select(F.col("doc_id").cast("bigint"), text_or_empty()), "doc_id"
    )
    texts_df = sorted_df.select("mark", "row.doc_id", "row.text")
    return write_to_staging(
        texts_df.mapInArrow(tokenize, "mark bigint, doc_id bigint, ids binary")
    )


def _count_ids(
    n_ids: int, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(n_ids, np.int64)
    for batch in slices(batches, "ids", _ID_BYTES_PER_FILE):
        ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), id_type)
        counts += np.bincount(ids, minlength=n_ids)
    seen_ids = np.flatnonzero(counts)
    yield pa.record_batch({"id": seen_ids, "count": counts[seen_ids]})


def _split_contiguous_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches at the target file size and at gaps in the ``mark`` sequence."""
    for batch in slices(batches, "ids", _ID_BYTES_PER_FILE):
        split_points = (
            np.flatnonzero(np.diff(batch["mark"].to_numpy()) != 1) + 1
        ).tolist()
        for start, end in zip([0, *split_points], [*split_points, batch.num_rows]):
            yield batch.slice(start, end - start)


def _write_files(
    root: str, rank_of: np.ndarray, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = file_system(root)
    fs.create_dir(f"{base_path}/tokens")
    for batch in _split_contiguous_batches(batches):
        packed = batch["ids"].to_pylist()
        ranks = rank_of[np.frombuffer(b"".join(packed), id_type)]
        records = np.empty(batch.num_rows, _RECORD_DTYPE)
        records["doc_id"] = batch["doc_id"].fill_null(0)
        records["has_id"] = batch["doc_id"].is_valid()
        records["n_tokens"] = [len(ids) // id_type.itemsize for ids in packed]
        first_seq_id = batch["mark"][0].as_py()
        file_path = (
            f"tokens/{first_seq_id:016x}-{TaskContext.get().taskAttemptId()}.tok"
        )
        with fs.open_output_stream(f"{base_path}/{file_path}") as stream:
            stream.write(struct.pack(_HEADER_FORMAT, _MAGIC, len(records), len(ranks)))
            for section in (records, *stream_vbyte.pack(ranks)):
                stream.write(section.tobytes())
        entry = {
            "file": file_path,
            "mark": first_seq_id,
            "n_docs": len(records),
            "n_tokens": len(ranks),
        }
        yield pa.RecordBatch.from_pylist([entry])


def write_token_files(
    docs: DataFrame, corpus_dir: str, tokenizer_file: str, end_id: int
) -> None:
    """Tokenize each document in full, append ``end_id`` and write in ascending ``doc_id`` order.

    A null or empty text yields only ``end_id``, and long texts are never split. Null ids sort first,
    ties are broken by row hash, and duplicate rows are kept. Other columns are ignored. An empty
    input gives an empty index. ``corpus_dir`` must not already contain a corpus.
    """
    spark = docs.sparkSession
    root = qualify_location(docs.sparkSession, corpus_dir)
    encoder = TextEncoder(tokenizer_file)
    n_ids = max(encoder.n_ids, end_id + 1)
    id_type = np.min_scalar_type(n_ids - 1)
    tokenized_df = _tokenize(docs, encoder, end_id, id_type)

    # Safe to collect: there is at most one row per token id in the vocabulary.
    counts = (
        tokenized_df.select("ids")
        .mapInArrow(partial(_count_ids, n_ids, id_type), "id bigint, count bigint")
        .groupBy("id")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by([("count", "descending"), ("id", "ascending")])
    )
    ranks = counts.add_column(0, "rank", [np.arange(counts.num_rows)])
    spark.createDataFrame(ranks, _RANKS_SCHEMA).coalesce(1).write.parquet(
        f"{corpus_dir}/ranks"
    )
    rank_of = np.zeros(n_ids, np.uint32)
    rank_of[ranks["id"].to_numpy()] = ranks["rank"].to_numpy()

    files_df = write_to_staging(
        tokenized_df.mapInArrow(
            partial(_write_files, root, rank_of, id_type), _FILES_SCHEMA
        )
    )
    token_offset = RunningAggregate("sum", "n_tokens", "before")
    index_df = running(
        files_df, [], ["mark"], F.shiftright("mark", 33), start=token_offset
    )
    index_df = index_df.select(
        "file", "n_docs", "n_tokens", F.zeroifnull("start").alias("start")
    )
    index_df.write.parquet(f"{corpus_dir}/index")


def parse_token_file(
    content: bytes, id_of: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Parse a file into document records and token ids, using ``id_of`` to map ranks to ids."""
    magic, n_docs, n_tokens = struct.unpack_from(_HEADER_FORMAT, content)
    if magic != _MAGIC:
        raise ValueError("This is not a token file")
    records = np.frombuffer(
        content, _RECORD_DTYPE, n_docs, struct.calcsize(_HEADER_FORMAT)
    )
    stream = np.frombuffer(
        content, np.uint8, offset=struct.calcsize(_HEADER_FORMAT) + records.nbytes
    )
    control, data = np.split(stream, [stream_vbyte.control_size(n_tokens)])
    return records, id_of[stream_vbyte.unpack(control, data, n_tokens)]


def _read_files(
    root: str, id_of: np.ndarray, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = file_system(root)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with fs.open_input_file(f"{base_path}/{entry['file']}") as file:
            records, ids = parse_token_file(file.read(), id_of)
        n_tokens = records["n_tokens"].astype(np.int64)
        ends = np.cumsum(n_tokens)
        tokens_by_doc = [
            tokens.tobytes() if packed else tokens
            for tokens in np.split(ids, ends[:-1])
        ]
        columns = {
            "doc_id": pa.array(records["doc_id"].copy(), mask=~records["has_id"]),
            "start": entry["start"] + ends - n_tokens,
            "n_tokens": n_tokens,
            "ids": tokens_by_doc,
        }
        yield pa.record_batch(columns)


def read_token_files(
    spark: SparkSession, corpus_dir: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the corpus, ``n_tokens`` and ``ids``.

    ``ids`` is an array, or a binary column of little-endian 32-bit integers if ``packed`` is true.
    """
    root = qualify_location(spark, corpus_dir)
    ranks = (
        spark.read.schema(_RANKS_SCHEMA)
        .parquet(f"{corpus_dir}/ranks")
        .toArrow()
        .sort_by("rank")
    )
    id_of = ranks["id"].to_numpy().astype("<i4")
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index_df = spark.read.schema("file string, start bigint").parquet(
        f"{corpus_dir}/index"
    )
    ids_sql_type = "binary" if packed else "array<int>"
    return index_df.repartition(n_partitions).mapInArrow(
        partial(_read_files, root, id_of, packed),
        f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_sql_type}",
    )
