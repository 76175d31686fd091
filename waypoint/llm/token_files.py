"""Token ids as flat binary files that training jobs map into memory.

A token folder holds, per part, `<name>.ids` (unsigned integers of the smallest width that fits the
vocabulary, little-endian), `<name>.offsets` (64-bit: where each document starts in that file, and
its end) and `<name>.docs` (64-bit document ids), and the table `index` with one row per part: its
order, its counts, and how many documents and tokens come before it.

Parts are ranges of doc_id, so ids run through the folder in ascending doc_id order. A retried task
writes files under a new name; only those named in the index count. The folder must be one that all
executors see: a shared mount, or a store that `pyarrow.fs` opens by its URI.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .tokens import encoder


def _open(folder: str, name: str):
    """A part's file, mapped into memory where the folder is a mounted one."""
    store, path = fs.FileSystem.from_uri(folder)
    return pa.memory_map(f"{path}/{name}") if isinstance(store, fs.LocalFileSystem) else store.open_input_file(f"{path}/{name}")


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int) -> None:
    """Encode `text` of every row, append `end_id`, and write the new token folder `folder`.

    `docs` has `doc_id` (an integer, not null) and `text`; other columns are ignored. Null and empty
    texts are the end id alone. Rows with equal doc_id are all written, next to each other. An empty
    table gives a folder without parts.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, store, name, ids, ends, doc_ids = encoder(tokenizer_path), None, "", None, [0], []
        width = "<u2" if max(encode.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        end = np.array([end_id], width).tobytes()
        for batch in batches:
            if ids is None:
                store, path = fs.FileSystem.from_uri(folder)
                store.create_dir(path)
                name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:8]}"
                ids = store.open_output_stream(f"{path}/{name}.ids")
            for text in batch["text"]:
                own = np.frombuffer(encode.encode(text.as_py()), "<u4").astype(width)
                ids.write(own.tobytes() + end)
                ends.append(ends[-1] + len(own) + 1)
            doc_ids.append(batch["doc_id"].cast(pa.int64()).to_numpy(zero_copy_only=False))
        if ids is None:
            return
        ids.close()
        for kind, values in (("offsets", np.array(ends, "<i8")), ("docs", np.concatenate(doc_ids).astype("<i8"))):
            with store.open_output_stream(f"{path}/{name}.{kind}") as file:
                file.write(values.tobytes())
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "name": [name], "width": [width],
                                          "documents": [len(ends) - 1], "tokens": [ends[-1]]})

    parts = (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
             .mapInArrow(write, "part bigint, name string, width string, documents bigint, tokens bigint"))
    parts.write.parquet(f"{folder}/parts")
    # One row per part: small enough for the single task that the running sums take.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (docs.sparkSession.read.parquet(f"{folder}/parts")
     .withColumns({f"{c}_before": F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("documents", "tokens")})
     .write.parquet(f"{folder}/index"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a token folder, from its files.

    Columns: doc_id, start (ids of all documents before it), n_tokens (with the end id) and
    ids_crc32 (of those ids as little-endian unsigned 32-bit integers).
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            offsets, doc_ids = (np.frombuffer(_open(folder, f"{part['name']}.{kind}").read(), "<i8") for kind in ("offsets", "docs"))
            size, ids = int(part["width"][-1]), _open(folder, f"{part['name']}.ids")
            for at in range(0, len(doc_ids), 10_000):
                own = offsets[at:at + 10_001]
                crc = [zlib.crc32(np.frombuffer(ids.read_at(size * int(b - a), size * int(a)), part["width"]).astype("<u4"))
                       for a, b in zip(own, own[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids[at:at + 10_000]), pa.array(own[:-1] + part["tokens_before"]), pa.array(np.diff(own)), pa.array(crc, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    index = spark.read.parquet(f"{folder}/index").select("part", "name", "width", "tokens_before")
    return (index.repartition(spark.sparkContext.defaultParallelism, "part")
            .mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))
