"""A corpus as flat token files with 64-bit document offsets, written and read in parallel.

Layout of a folder: for each partition of the corpus a file ``*.ids`` with the
token ids of its documents one after another (unsigned 16-bit integers if the
vocabulary allows, else 32-bit), a file ``*.offsets`` with the 64-bit positions
where its documents begin and a last one where they end, and a file ``*.docs``
with their 64-bit doc_ids. All are little-endian and without headers, so they
can be memory-mapped. The table ``manifest`` names the files in corpus order
with the documents and ids before each: the prefix sums that turn a position
in a file into one in the corpus.

Every task writes files under names of its own, and the manifest lists only
the files of tasks that finished, so a task that ran twice does no harm.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.llm.piece_ids import byte_level_ids
from cargolake.llm.staging import bound_batches

#: The doc_id written for a null one.
NO_ID = -(1 << 63)
_MANIFEST = "partition long, name string, width long, documents long, ids long, documents_before long, ids_before long"
_READ_AT_ONCE = 4096


def _opened(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder and the path in it. Arrow knows Hadoop's names for S3 only as ``s3``."""
    return pafs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", folder))


def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> None:
    """Tokenize ``documents`` (doc_id, text) and write them to a new ``folder`` in ascending order of doc_id.

    ``end_id`` closes each document; a null or empty text is that id alone.
    Null doc_ids come first; rows with the same doc_id follow the hash of their text.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    order = [F.col("doc_id"), F.xxhash64("text")]

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_ids(tokenizer_path)
        width = encode.dtype.itemsize
        end = end_id.to_bytes(width, "little")
        store, path = _opened(folder)
        store.create_dir(path, recursive=True)
        partition = TaskContext.get().partitionId()
        name = f"{partition:06d}-{uuid.uuid4().hex}"
        documents_written = position = 0
        with (
            store.open_output_stream(f"{path}/{name}.ids") as ids_file,
            store.open_output_stream(f"{path}/{name}.offsets") as offsets_file,
            store.open_output_stream(f"{path}/{name}.docs") as docs_file,
        ):
            for batch in batches:
                starts = []
                for text in batch.column(1):
                    ids = encode(text.as_py() or "") + end
                    ids_file.write(ids)
                    starts.append(position)
                    position += len(ids) // width
                offsets_file.write(np.array(starts, "<i8").tobytes())
                docs_file.write(batch.column(0).fill_null(NO_ID).to_numpy().astype("<i8").tobytes())
                documents_written += batch.num_rows
            offsets_file.write(np.array([position], "<i8").tobytes())
        yield pa.RecordBatch.from_pylist(
            [{"partition": partition, "name": name, "width": width, "documents": documents_written, "ids": position}]
        )

    schema = "partition long, name string, width long, documents long, ids long"
    ordered = documents.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    # One row per partition; the base of each is the sum of those before it.
    parts = sorted(tuple(r) for r in ordered.mapInArrow(written, schema).collect() if r["documents"])
    before = zip(accumulate((p[3] for p in parts), initial=0), accumulate((p[4] for p in parts), initial=0))
    manifest = spark.createDataFrame([(*p, *b) for p, b in zip(parts, before)], _MANIFEST)
    manifest.coalesce(1).write.parquet(f"{folder}/manifest")


def _integers(store: pafs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A file's integers: memory-mapped where the folder is mounted, else read."""
    if isinstance(store, pafs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) per document of a folder of token files.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own with
    the end id; ``ids_crc32`` is taken over its ids as unsigned 32-bit integers.
    """
    manifest = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _opened(folder)
        for part in (row for batch in batches for row in batch.to_pylist()):
            file = f"{path}/{part['name']}"
            ids = _integers(store, f"{file}.ids", f"<u{part['width']}")
            offsets, docs = (_integers(store, f"{file}.{kind}", "<i8") for kind in ("offsets", "docs"))
            for at in range(0, len(docs), _READ_AT_ONCE):
                bounds = np.array(offsets[at : at + _READ_AT_ONCE + 1])
                doc_ids = np.array(docs[at : at + _READ_AT_ONCE])
                sums = [crc32(ids[a:b].astype("<u4")) for a, b in zip(bounds, bounds[1:])]
                columns = [
                    pa.array(doc_ids, mask=doc_ids == NO_ID),
                    pa.array(bounds[:-1] + part["ids_before"]),
                    pa.array(np.diff(bounds)),
                    pa.array(sums, pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)

    # One task per file. Spark joins small partitions unless their number is given.
    files = manifest.repartition(max(1, manifest.count()))
    return files.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
