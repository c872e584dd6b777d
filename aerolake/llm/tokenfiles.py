"""Token ids of a corpus as flat binary files that a training job can memory-map.

A part of the corpus is three files: ``<part>.ids`` holds the ids of its documents without
gaps as little-endian unsigned integers (16 bits if the vocabulary fits, else 32),
``<part>.offsets`` the 64-bit position where each document starts plus the end, and
``<part>.docs`` the documents' ids.  Parts follow each other in ascending document id, and a
part's base in the whole corpus is the sum of the tokens of the parts before it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.encoding import shared_encoder
from aerolake.llm.storage import make_folder, mapped, open_for_writing

_WRITTEN = "part int, name string, documents long, unnamed long, tokens long"
_READ_BACK = "doc_id long, start long, ids binary"
_DOCUMENTS_AT_ONCE = 1024


@dataclass(frozen=True)
class Part:
    """One written part: its files' common name, its size and its base in the corpus."""

    name: str
    documents: int
    unnamed: int
    tokens: int
    base: int


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> list[Part]:
    """Encode every document and write it, with ``end_id`` behind it, into ``folder``.

    Null texts count as empty.  Documents with a null id come first; repeated rows are each
    written.  Files of failed attempts keep their own names and are in no manifest.  The
    manifest (one line for each part) is written last, as ``manifest.json``.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    make_folder(folder)
    written = (
        docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
        .repartitionByRange(parts, "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(partial(_write_part, folder=folder, tokenizer=tokenizer, end_id=end_id), _WRITTEN)
        .collect()
    )
    written.sort(key=lambda r: r.part)
    bases = accumulate((r.tokens for r in written), initial=0)
    manifest = [Part(r.name, r.documents, r.unnamed, r.tokens, base) for r, base in zip(written, bases)]
    with open_for_writing(f"{folder}/manifest.json") as f:
        f.write("\n".join(json.dumps(asdict(p)) for p in manifest).encode())
    return manifest


def read_manifest(folder: str) -> list[Part]:
    return [Part(**json.loads(line)) for line in mapped(f"{folder}/manifest.json").to_pybytes().splitlines()]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the written corpus: its id, its start in the whole corpus and its ids
    (little-endian unsigned 32-bit), read from the memory-mapped files part by part."""
    parts = [tuple(asdict(p).values()) for p in read_manifest(folder)]
    listed = spark.createDataFrame(parts, "name string, documents long, unnamed long, tokens long, base long")
    return listed.repartition(max(1, len(parts))).mapInArrow(partial(_read_parts, folder=folder), _READ_BACK)


def _width(vocabulary_size: int, end_id: int) -> str:
    return "<u2" if max(vocabulary_size - 1, end_id) < 1 << 16 else "<u4"


def _write_part(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = shared_encoder(tokenizer)
    width = _width(encoder.vocabulary_size, end_id)
    end = np.array([end_id], "<u4").tobytes()
    part, unnamed, at = TaskContext.get().partitionId(), 0, 0
    name = f"{part:06d}-{uuid.uuid4().hex}.{width[1:]}"
    with (
        open_for_writing(f"{folder}/{name}.ids") as ids,
        open_for_writing(f"{folder}/{name}.offsets") as offsets,
        open_for_writing(f"{folder}/{name}.docs") as names,
    ):
        documents = 0
        for batch in batches:
            unnamed += batch.column("doc_id").null_count
            names.write(np.ascontiguousarray(batch.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False), "<i8"))
            texts = batch.column("text")
            for first in range(0, batch.num_rows, _DOCUMENTS_AT_ONCE):
                encoded = [encoder.encode(t) + end for t in texts.slice(first, _DOCUMENTS_AT_ONCE).to_pylist()]
                ends = at + np.cumsum([len(e) // 4 for e in encoded])
                offsets.write(np.concatenate(([at], ends[:-1])).astype("<u8"))
                ids.write(np.frombuffer(b"".join(encoded), "<u4").astype(width))
                at, documents = int(ends[-1]), documents + len(encoded)
        offsets.write(np.array([at], "<u8"))
    columns = [[part], [name], [documents], [unnamed], [at]]
    kinds = [pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["part", "name", "documents", "unnamed", "tokens"])


def _read_parts(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for part in (row for batch in batches for row in batch.to_pylist()):
        at = f"{folder}/{part['name']}"
        ids = np.frombuffer(mapped(f"{at}.ids"), "<" + part["name"].rpartition(".")[2])
        offsets = np.frombuffer(mapped(f"{at}.offsets"), "<u8").astype(np.int64)
        docs = np.frombuffer(mapped(f"{at}.docs"), "<i8")
        for first in range(0, len(docs), _DOCUMENTS_AT_ONCE):
            last = min(first + _DOCUMENTS_AT_ONCE, len(docs))
            bounds = offsets[first : last + 1]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(docs[first:last], mask=np.arange(first, last) < part["unnamed"]),
                    pa.array(part["base"] + bounds[:-1]),
                    pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()),
                ],
                ["doc_id", "start", "ids"],
            )
