"""Token ids in Arrow files of equal-length sequences that can be read in place.

The ids of all documents, in ascending order of doc_id, form one long row that is cut into
sequences of ``length`` ids.  Each task writes the documents of one range as one Arrow IPC
file; a row of it is a sequence:

* ``ids``: fixed-size list of unsigned 16-bit ids (32-bit for larger vocabularies),
* ``mask``: fixed-size list of booleans (one bit each), false for padding,
* ``ended``, ``ends``: doc_id of each document whose last token lies in the sequence, and the
  place after that token.

All batches but a file's last have ``BATCH_ROWS`` rows and nothing is compressed, so any sequence
of a memory-mapped file is found by arithmetic and read without a copy.  Only the last
sequence of a file is padded.  :func:`write_token_files` returns the list of files;
files of failed task attempts have names of their own and are not on it.

Defined cases: a NULL or empty text is its end token alone; NULL doc_ids come first; rows
that repeat a doc_id are all written, ordered by text hash; an empty table gives no files;
extra columns are ignored.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.llm.common import table
from fieldbook.llm.word_tokens import word_tokenizer
from fieldbook.operators.materialize import Workspace

BATCH_ROWS = 256


class TokenFileWriter:
    """Writes documents, one after the other, as equal-length sequences."""

    def __init__(self, sink, length: int, id_type: np.dtype):
        self.length, self.id_type = length, np.dtype(id_type)
        self.schema = pa.schema([
            ("ids", pa.list_(pa.from_numpy_dtype(self.id_type), length)),
            ("mask", pa.list_(pa.bool_(), length)),
            ("ended", pa.list_(pa.int64())),
            ("ends", pa.list_(pa.int32())),
        ])
        self.file = ipc.new_file(sink, self.schema)
        self._clear()

    def _clear(self) -> None:
        self.ids = np.zeros(BATCH_ROWS * self.length, dtype=self.id_type)
        self.ended: list[list[int | None]] = [[] for _ in range(BATCH_ROWS)]
        self.ends: list[list[int]] = [[] for _ in range(BATCH_ROWS)]
        self.used = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Append a document, which has one id at least."""
        done = 0
        while done < len(ids):
            if self.used == len(self.ids):
                self._flush()
            n = min(len(ids) - done, len(self.ids) - self.used)
            self.ids[self.used:self.used + n] = ids[done:done + n]
            self.used += n
            done += n
        row, place = divmod(self.used - 1, self.length)
        self.ended[row].append(doc_id)
        self.ends[row].append(place + 1)

    def _flush(self) -> None:
        rows = -(-self.used // self.length)
        room = rows * self.length
        fixed = [pa.FixedSizeListArray.from_arrays(pa.array(a), self.length) for a in (self.ids[:room], np.arange(room) < self.used)]
        lists = [pa.array(a[:rows], self.schema.field(n).type) for n, a in (("ended", self.ended), ("ends", self.ends))]
        self.file.write_batch(pa.record_batch([*fixed, *lists], schema=self.schema))
        self._clear()

    def close(self) -> None:
        if self.used:
            self._flush()
        self.file.close()


class TokenFile:
    """Random access to the sequences of one file; arrays are views of the file's own bytes."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        local = isinstance(system, fs.LocalFileSystem)
        self.source = pa.memory_map(name) if local else system.open_input_file(name)
        self.file = ipc.open_file(self.source)
        self.length = self.file.schema.field("ids").type.list_size

    def __len__(self) -> int:
        batches = self.file.num_record_batches
        return (batches - 1) * BATCH_ROWS + self.file.get_batch(batches - 1).num_rows if batches else 0

    def sequence(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Ids and mask of a sequence."""
        batch, row = self.file.get_batch(number // BATCH_ROWS), number % BATCH_ROWS
        return batch.column("ids")[row].values.to_numpy(zero_copy_only=True), batch.column("mask")[row].values

    def documents(self) -> Iterator[tuple[int | None, int, int, int]]:
        """doc_id, start in this file, number of ids and their crc32, for each document in order."""
        start = length = checksum = 0
        for number in range(self.file.num_record_batches):
            batch = self.file.get_batch(number)
            ids = batch.column("ids").flatten().to_numpy(zero_copy_only=True).astype("<u4")
            ends = batch.column("ends").flatten().to_numpy() + self.length * batch.column("ends").value_parent_indices().to_numpy()
            at = 0
            for doc, end in zip(batch.column("ended").flatten().to_pylist(), ends.tolist()):
                checksum, length = zlib.crc32(ids[at:end], checksum), length + end - at
                yield doc, start, length, checksum
                start, at, length, checksum = start + length, end, 0, 0
            rest = ids[at:batch.column("mask").flatten().true_count]
            checksum, length = zlib.crc32(rest, checksum), length + len(rest)

    def close(self) -> None:
        self.source.close()


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenise ``documents`` into files under ``folder``; one row for each file, to be evaluated once.

    Columns: part (the files' order), path, n_tokens.  ``folder`` must be one that all executors
    can write to and that Arrow can open (a shared mount, S3, GCS, HDFS).
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, writer, tokens = TaskContext.get(), None, 0
        path = f"{folder}/part-{task.partitionId():05d}-{task.taskAttemptId()}.arrow"
        tokenizer = word_tokenizer(definition.value)
        id_type = np.uint16 if tokenizer.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        for batch in batches:
            for doc, ids in zip(batch["doc_id"], tokenizer.encode(batch["text"])):
                if writer is None:
                    system, name = fs.FileSystem.from_uri(path)
                    system.create_dir(os.path.dirname(name), recursive=True)
                    sink = system.open_output_stream(name)
                    writer = TokenFileWriter(sink, length, id_type)
                ids = np.append(np.frombuffer(ids, dtype="<u4"), end_id)
                writer.add(None if doc == "" else int(doc), ids)
                tokens += len(ids)
        if writer is not None:
            writer.close()
            sink.close()
            yield pd.DataFrame({"part": [task.partitionId()], "path": [path], "n_tokens": [tokens]})

    # Ids travel as text, since pandas would turn a column with a NULL into floating-point numbers.
    # The last key only lets rows that repeat a document spread over several ranges.
    order = ["doc_id", "_hash", "_row"]
    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("_hash"), F.monotonically_increasing_id().alias("_row"))
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    named = ranged.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"), "text")
    return named.mapInPandas(write, "part bigint, path string, n_tokens bigint")


def read_documents(files: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before), n_tokens and ids_crc32 of every document in the files."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, before in zip(batch["path"], batch["before"]):
                file = TokenFile(path)
                rows = []
                for doc, start, length, checksum in file.documents():
                    rows.append((doc, before + start, length, checksum))
                    if len(rows) == 10_000:
                        yield frame(rows)
                        rows = []
                yield frame(rows)
                file.close()

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame({n: pd.array([r[i] for r in rows], dtype="Int64") for i, n in enumerate(("doc_id", "start", "n_tokens", "ids_crc32"))})

    # One row for each file, so a single ordered window is small.
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("part", "path", F.coalesce(F.sum("n_tokens").over(ahead), F.lit(0)).alias("before"))
    spread = placed.repartitionByRange(max(files.count(), 1), "part")
    return spread.mapInPandas(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def stored_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as token files and return each document's place and checksum as read from them.

    The files stay in the shared folder, next to the table that lists them.  The folder of
    tokenizers defaults to TOKENIZER_DIR.
    """
    work = Workspace(spark, "token_files")
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(table(spark, tables_dir, "documents"), f"{work.root}/sequences", tokenizer_file)
    return read_documents(work.save(files, "files"))
