"""Reading text files stored in different character sets."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from leafmill.sources.files import plain_path

ENCODING_FIELD = re.compile(rb"(?i)Character set encoding:[ \t]*([^\r\n]*)")
MAC_ROMAN_NAMES = ("macroman", "macintosh", "xmacroman")
#: The characters of Windows-1252 where they differ from Latin-1; its unused bytes are control characters.
WINDOWS_1252 = {b: bytes([b]).decode("cp1252", "ignore") or chr(b) for b in range(0x80, 0xA0)}


def decode_text(content: bytes) -> tuple[str, str]:
    """The character set of a file and its text, in which every byte counts.

    Bytes that are valid UTF-8 are UTF-8, whatever the header says, as other
    sets hardly ever look like it. Others are Mac Roman if the header says so, and Windows-1252 if not.
    """
    try:
        return "UTF-8", content.decode()
    except UnicodeDecodeError:
        named = ENCODING_FIELD.search(content)
        if named and re.sub(rb"[^a-z]", b"", named[1].lower()).decode() in MAC_ROMAN_NAMES:
            return "Mac Roman", content.decode("mac_roman")
        return "Windows-1252", content.decode("latin-1").translate(WINDOWS_1252)


def read_decoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``file_path, encoding, text`` of every file below ``folder``, each in the character set it was stored in."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # One file at a time, as files may be large.
            for n, content in enumerate(batch.column(1)):
                encoding, text = decode_text(content.as_py())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(n, 1), pa.array([encoding]), pa.array([text])], ["file_path", "encoding", "text"])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(plain_path("_metadata.file_path").alias("file_path"), "content").mapInArrow(decode, "file_path string, encoding string, text string")
