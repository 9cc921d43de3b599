"""Token ids of a corpus in compact files, in the order of ``doc_id``.

A corpus is a folder with three Parquet tables:

* ``codebook`` (``token, length``): the code length of each id that occurs. The code is the canonical
  Huffman code of these lengths, at most 16 bits, fitted to the counts over the whole corpus.
* ``blocks`` (``part, block, first, doc_ids, sizes, stretches, bits``): blocks of whole documents. Parts
  and blocks follow one another in the order of ``doc_id``; ``first`` counts the ids before a block in its
  part, ``sizes`` the ids of its documents, and ``stretches`` holds the bit position of every 128th id.
* ``parts`` (``part, before``): the ids in all earlier parts.

Every block decodes on its own. A null text counts as empty and holds the end id alone; rows without a
``doc_id`` come first, rows with equal ids follow one another, and an empty table gives empty files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType
from tokenizers import Tokenizer

from shoplens.llm.batches import id_and_text, slices, texts
from shoplens.llm.byte_bpe import byte_bpe
from shoplens.llm.huffman import Coder, code_lengths
from shoplens.llm.storage import stored

BLOCK_BYTES = 1 << 20  # of ids on the way there; a longer document is a block of its own


def write_tokens(docs: DataFrame, tokenizer: str, path: str, *, end_id: int = 0) -> None:
    """Encode each text with the tokenizer file, add ``end_id`` and write the corpus to the new folder ``path``."""
    doc_id = docs.schema["doc_id"]
    # Two bytes hold an id of most vocabularies: half of what is written and shuffled on the way.
    kind = "<u2" if max(end_id + 1, Tokenizer.from_file(tokenizer).get_vocab_size()) <= 1 << 16 else "<u4"
    with_ids = StructType([doc_id, StructField("ids", BinaryType()), StructField("counts", ArrayType(LongType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The ids of each document, and in a row of its own how often a task has seen each id."""
        bpe, end, counts = byte_bpe(tokenizer, kind), np.array([end_id], kind).tobytes(), np.zeros(0, np.int64)
        arrow = to_arrow_schema(with_ids)
        for batch in slices(batches):
            ids = [ids + end for ids in bpe.encode(texts(batch))]
            more = np.bincount(np.frombuffer(b"".join(ids), kind), minlength=len(counts))
            more[: len(counts)] += counts
            counts = more
            columns = [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.nulls(len(ids), arrow.field("counts").type)]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)
        yield pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip((None, None, counts), arrow)], schema=arrow)

    encoded = stored(id_and_text(docs).mapInArrow(encode, with_ids), "tokens")
    tokens = encoded.where("ids IS NOT NULL").select("doc_id", "ids")
    # As many rows as the vocabulary has ids, whatever the corpus.
    seen = encoded.where("counts IS NOT NULL").select(F.posexplode("counts").alias("token", "count")).where("count > 0")
    counts = seen.groupBy("token").agg(F.sum("count").alias("count")).collect()
    by_token = np.zeros(max((row["token"] for row in counts), default=0) + 1, np.int64)
    for row in counts:
        by_token[row["token"]] = row["count"]
    lengths = code_lengths(by_token, limit=max(16, len(counts).bit_length()))

    fields = [(name, LongType()) for name in ("part", "block", "first")]
    fields += [("doc_ids", ArrayType(doc_id.dataType)), ("sizes", ArrayType(LongType()))]
    fields += [("stretches", ArrayType(LongType())), ("bits", BinaryType())]
    schema = StructType([StructField(*field) for field in fields])

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, coder, first = TaskContext.get().partitionId(), Coder(lengths), 0
        for block, batch in enumerate(slices(batches, "ids", BLOCK_BYTES)):
            ids = batch.column("ids").to_pylist()
            sizes = [len(raw) // np.dtype(kind).itemsize for raw in ids]
            bits, stretches = coder.encode(np.frombuffer(b"".join(ids), kind))
            row = [part], [block], [first], [batch.column("doc_id").to_pylist()], [sizes], [stretches], [bits]
            yield pa.RecordBatch.from_arrays(
                [pa.array(value, field.type) for value, field in zip(row, to_arrow_schema(schema))],
                schema=to_arrow_schema(schema),
            )
            first += sum(sizes)

    spark = docs.sparkSession
    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(to_blocks, schema).write.parquet(f"{path}/blocks")
    codebook = [(token, int(lengths[token])) for token in np.flatnonzero(lengths).tolist()]
    spark.createDataFrame(codebook, "token long, length long").coalesce(1).write.parquet(f"{path}/codebook")
    ids = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, size: total + size)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = spark.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum(ids).alias("ids"))
    before = F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before")
    totals.select("part", before).write.parquet(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of each document: the ids before it in the corpus, and its own.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    codebook = spark.read.parquet(f"{path}/codebook").collect()
    lengths = np.zeros(max((row["token"] for row in codebook), default=0) + 1, np.uint8)
    for row in codebook:
        lengths[row["token"]] = row["length"]
    blocks = spark.read.parquet(f"{path}/blocks").join(spark.read.parquet(f"{path}/parts"), "part")
    doc_id = StructField("doc_id", blocks.schema["doc_ids"].dataType.elementType)
    schema = StructType([doc_id, StructField("start", LongType()), StructField("ids", BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(lengths)
        for batch in slices(batches, "bits", 1):
            row = batch.to_pylist()[0]
            sizes = np.array(row["sizes"])
            raw = coder.decode(row["bits"], np.array(row["stretches"]), int(sizes.sum())).astype("<u4").tobytes()
            ends = np.cumsum(sizes)
            starts = ends - sizes
            ids = [raw[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
            columns = [row["doc_ids"], starts + row["first"] + row["before"], ids]
            arrow = to_arrow_schema(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return blocks.select("doc_ids", "sizes", "stretches", "bits", "first", "before").mapInArrow(decode, schema)
