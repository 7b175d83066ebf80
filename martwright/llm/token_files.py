"""Read and write a corpus as flat token ID files that a training job can memory-map.

A directory contains ``manifest.json`` and three files for each part it lists. All numbers are
little-endian, and the first two files have no header.

- ``<name>.bin``: the concatenated token IDs of the part's documents, in the manifest's ``dtype``.
- ``<name>.idx``: unsigned 64-bit token offsets, one per document plus a final end offset.
- ``<name>.arrow``: the document IDs, as an Arrow IPC file.

A part's ``first_token`` and ``first_document`` are cumulative counts over the preceding parts.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from martwright.llm.texts import text_bytes
from martwright.llm.tokens import ID_TYPE, text_encoder
from martwright.sources.folders import Folder

MANIFEST = "manifest.json"
_TOKENS_AT_ONCE = 2**21


def write_token_files(
    docs: DataFrame,
    target: str,
    tokenizer_file: str,
    end_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
) -> dict:
    """Tokenize documents, write them in document ID order and return the manifest.

    Documents are range-partitioned by ID, one part per partition, so the session's shuffle settings
    determine part size. Token IDs use 16 bits if they all fit, otherwise 32. Each document ends
    with ``end_id``; a null or empty text yields only ``end_id``. Null document IDs sort first, ties
    are broken by a hash of the text, and rows are not deduplicated.

    Each task attempt writes to unique file names. The manifest is written last and lists only the
    successful attempts, so it is safe to retry after executor loss or rerun an interrupted job.
    Raises ``FileExistsError`` if ``target`` already contains a manifest.
    """
    spark = docs.sparkSession
    folder = Folder(spark, target)
    if folder.exists(MANIFEST):
        raise FileExistsError(folder.path(MANIFEST))
    max_token_id = max(
        end_id, *Tokenizer.from_file(tokenizer_file).get_vocab().values()
    )
    dtype = "<u2" if max_token_id < 2**16 else "<u4"
    get_encoder = text_encoder(spark, tokenizer_file, end_id)
    uri = folder.uri("")

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        name = f"tokens-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}"
        encode, (filesystem, root) = get_encoder(), _file_system(uri)
        filesystem.create_dir(root)
        lengths, doc_ids = [0], []
        with filesystem.open_output_stream(
            f"{root}/{name}.bin", buffer_size=2**20
        ) as out:
            for batch in chain([first_batch], batches):
                # Copy the IDs, since a view would also keep the batch's texts in memory.
                doc_ids.append(pa.concat_arrays([batch["id"]]))
                for encoded in encode(batch["text"]):
                    ids = np.frombuffer(encoded, ID_TYPE)
                    out.write(ids.astype(dtype))
                    lengths.append(len(ids))
        with filesystem.open_output_stream(f"{root}/{name}.idx") as out:
            out.write(np.cumsum(lengths, dtype="<u8"))
        table = pa.table({doc_id: pa.chunked_array(doc_ids)})
        with filesystem.open_output_stream(f"{root}/{name}.arrow") as out:
            with pa.ipc.new_file(out, table.schema) as writer:
                writer.write(table)
        yield pa.record_batch(
            {"name": [name], "documents": [len(table)], "tokens": [sum(lengths)]}
        )

    texts = docs.select(col(doc_id).alias("id"), text_bytes(text).alias("text"))
    sort_keys = ["id", xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    part_stats = sorted_texts.mapInArrow(
        write_part, "name string, documents long, tokens long"
    )
    parts, doc_count, token_count = [], 0, 0
    for part in sorted(part_stats.collect()):
        parts.append(
            {**part.asDict(), "first_document": doc_count, "first_token": token_count}
        )
        doc_count = doc_count + part.documents
        token_count = token_count + part.tokens
    manifest = {
        "dtype": dtype,
        "end_id": end_id,
        "key": {"name": doc_id, "type": texts.schema["id"].dataType.simpleString()},
        "documents": doc_count,
        "tokens": token_count,
        "parts": parts,
    }
    folder.create_text(MANIFEST, json.dumps(manifest, indent=1))
    return manifest


def read_token_files(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per document with its ID, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus. ``ids`` uses 32 bits per token
    regardless of the stored dtype. Each part is read by a separate task.
    """
    folder = Folder(spark, source)
    manifest = json.loads(folder.read_text(MANIFEST))
    uri = folder.uri("")
    key, parts = manifest["key"], manifest["parts"]

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part_index in batch["id"].to_pylist():
                yield from _read_part(
                    uri, parts[part_index], np.dtype(manifest["dtype"])
                )

    part_indices = spark.range(len(parts), numPartitions=max(len(parts), 1))
    schema = f"id {key['type']}, start long, n_tokens long, ids binary"
    return part_indices.mapInArrow(read_parts, schema).withColumnRenamed(
        "id", key["name"]
    )


def _read_part(uri: str, part: dict, dtype: np.dtype) -> Iterator[pa.RecordBatch]:
    """Read one part in batches, using memory maps for local files and range reads otherwise."""
    storage, root = _file_system(uri)
    opener = (
        pa.memory_map
        if isinstance(storage, fs.LocalFileSystem)
        else storage.open_input_file
    )
    stem = f"{root}/{part['name']}"
    with opener(f"{stem}.idx") as index_file, opener(f"{stem}.arrow") as doc_id_file:
        offsets = np.frombuffer(index_file.read_buffer(), "<u8").astype(np.int64)
        doc_ids = pa.ipc.open_file(doc_id_file).read_all().column(0).combine_chunks()
    with opener(f"{stem}.bin") as token_file:
        if (len(offsets) - 1, token_file.size()) != (
            len(doc_ids),
            part["tokens"] * dtype.itemsize,
        ):
            raise ValueError(f"{stem} does not match its manifest")
        batch_starts = np.unique(offsets[:-1] // _TOKENS_AT_ONCE, return_index=True)[
            1
        ].tolist()
        for start, end in zip(batch_starts, [*batch_starts[1:], len(doc_ids)]):
            bounds = offsets[start : end + 1]
            token_file.seek(bounds[0] * dtype.itemsize)
            buffer = token_file.read_buffer((bounds[-1] - bounds[0]) * dtype.itemsize)
            ids = np.split(
                np.frombuffer(buffer, dtype).astype(ID_TYPE), bounds[1:-1] - bounds[0]
            )
            yield pa.record_batch(
                {
                    "id": doc_ids[start:end],
                    "start": part["first_token"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": [doc_tokens.tobytes() for doc_tokens in ids],
                }
            )


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path. Remote schemes need Arrow support."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)
