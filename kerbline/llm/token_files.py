"""Flat token files: little-endian ids with a separator after each document, and no index.

To count tokens, each file is split into blocks that are scanned for separators in parallel. A
prefix scan over per-block summaries then gives each block the number of preceding documents and
the end offset of the last one, so a document can span any number of blocks.

Files are accessed through ``pyarrow.fs`` because no Spark data source reads raw byte ranges.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from kerbline.llm.batches import Batches, Columns, to_list_array, map_batches
from kerbline.llm.documents import stored, select_texts
from kerbline.llm.tokenising import Vocabulary
from kerbline.sources.files import Folder

_TASK_BYTES = 256 << 20
_PRECEDING_BLOCKS_WINDOW = "(PARTITION BY file ORDER BY block_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def count_tokens(
    spark: SparkSession,
    folder: str,
    separator: int,
    id_bytes: int = 2,
    block_tokens: int = 1 << 21,
) -> DataFrame:
    """Count the tokens of each document in the token files under ``folder``.

    Returns one row per document. ``file`` is the path relative to the folder, ``ordinal`` the
    document's 0-based index in the file, ``start`` its token offset and ``tokens`` its length
    excluding the separator. Adjacent separators delimit an empty document. Ids after a file's last
    separator form a document with ``terminated`` set to false. Empty files and folders produce no
    rows; a file whose size is not a multiple of ``id_bytes`` raises an error.
    """
    root = Folder(spark, folder).absolute()
    blocks = _list_file_blocks(spark, root, block_tokens * id_bytes)

    def find_separators(batches: Batches) -> Iterator[Columns]:
        fs, base_path = _resolve_filesystem(root)
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            if block["file_bytes"] % id_bytes:
                raise ValueError(
                    f"{block['file']} does not consist of {id_bytes}-byte ids"
                )
            with fs.open_input_file(f"{base_path}/{block['file']}") as file:
                content = file.read_at(block["bytes"], block["first_byte"])
            ids = np.frombuffer(content, f"<u{id_bytes}")
            start = block["first_byte"] // id_bytes
            ends = np.flatnonzero(ids == separator)
            if (
                block["first_byte"] + len(content) == block["file_bytes"]
                and ids[-1] != separator
            ):
                ends = np.append(ends, len(ids))
            yield {
                "file": [block["file"]],
                "file_tokens": [block["file_bytes"] // id_bytes],
                "block_start": [start],
                "ends": to_list_array(np.array([0, len(ends)]), start + ends),
            }

    schema = "file string, file_tokens long, block_start long, ends array<long>"
    return _merge_block_documents(
        stored(map_batches(blocks, find_separators, schema), "separators")
    )


def _list_file_blocks(spark: SparkSession, root: str, block_bytes: int) -> DataFrame:
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    files = listing.selectExpr(
        f"substring(path, {len(root) + 2}) AS file", "length AS file_bytes"
    )
    total_bytes = files.selectExpr("sum(file_bytes)").first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / _TASK_BYTES)
    )
    return (
        files.filter("file_bytes > 0")
        .selectExpr(
            "*", f"explode(sequence(0L, file_bytes - 1, {block_bytes})) AS first_byte"
        )
        .selectExpr("*", f"least({block_bytes}, file_bytes - first_byte) AS bytes")
        .repartition(num_partitions)
    )


def _merge_block_documents(blocks: DataFrame) -> DataFrame:
    summaries = blocks.selectExpr(
        "file",
        "block_start",
        "size(ends) AS documents",
        "try_element_at(ends, -1) AS last_end",
    )
    block_offsets = summaries.selectExpr(
        "file",
        "block_start",
        f"coalesce(sum(documents) OVER {_PRECEDING_BLOCKS_WINDOW}, 0) AS documents_before",
        f"coalesce(max(last_end) OVER {_PRECEDING_BLOCKS_WINDOW}, -1) AS end_before",
    )
    document_structs = """transform(ends, (stop, i) -> named_struct(
        'ordinal', documents_before + i,
        'start', coalesce(get(ends, i - 1), end_before) + 1,
        'stop', stop))"""
    return (
        blocks.join(block_offsets, ["file", "block_start"])
        .selectExpr("file", "file_tokens", f"inline({document_structs})")
        .selectExpr(
            "file",
            "ordinal",
            "start",
            "stop - start AS tokens",
            "stop < file_tokens AS terminated",
        )
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    separator: int,
    id_bytes: int = 2,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write each row's token ids to files of about ``file_bytes``; return doc_id, file and ordinal.

    A null or empty text is written as just a separator. Raises an error if an encoded text contains
    the separator or an id too large for ``id_bytes``. Each file is written under a temporary name
    and renamed once complete. A task that runs twice can leave an orphan file, which the returned
    rows never reference.
    """
    root = Folder(docs.sparkSession, folder).absolute()
    driver_fs, output_path = _resolve_filesystem(root)
    driver_fs.create_dir(output_path)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        fs, base_path = _resolve_filesystem(root)
        encoded_batches = vocabulary.encode(batches, separator)
        for first_batch in encoded_batches:
            file_name = f"{uuid.uuid4().hex}.tokens"
            docs_written = 0
            with fs.open_output_stream(f"{base_path}/_{file_name}") as file:
                for rows, _, ids in chain([first_batch], encoded_batches):
                    file.write(_downcast_ids(ids, len(rows), separator, id_bytes))
                    yield {
                        "doc_id": rows["doc_id"],
                        "file": pa.repeat(file_name, len(rows)),
                        "ordinal": docs_written + np.arange(len(rows)),
                    }
                    docs_written += len(rows)
                    if file.tell() >= file_bytes:
                        break
            fs.move(f"{base_path}/_{file_name}", f"{base_path}/{file_name}")

    doc_locations = map_batches(
        select_texts(docs), write_partition, "doc_id long, file string, ordinal long"
    )
    return stored(doc_locations, "token-places")


def _downcast_ids(
    ids: np.ndarray, num_documents: int, separator: int, id_bytes: int
) -> np.ndarray:
    if np.count_nonzero(ids == separator) != num_documents:
        raise ValueError(f"the separator {separator} also occurs inside a text")
    if int(ids.max()) >= 256**id_bytes:
        raise ValueError(f"the id {ids.max()} does not fit into {id_bytes} bytes")
    return ids.astype(f"<u{id_bytes}")


def _resolve_filesystem(hadoop_uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path.

    Hadoop leaves paths unescaped and uses its own ``s3a`` scheme for S3, so both need converting.
    """
    return FileSystem.from_uri(
        quote(hadoop_uri, safe=":/@").replace("s3a://", "s3://", 1)
    )
