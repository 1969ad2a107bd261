"""Extract zip archives on executors, since Spark has no zip codec."""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa

CONTENT_COLUMNS = (
    "problem string, n_members int, sheet_bytes bigint, sheets array<string>"
)

_CONTENT_TYPES = {
    "problem": pa.string(),
    "n_members": pa.int32(),
    "sheet_bytes": pa.int64(),
    "sheets": pa.list_(pa.string()),
}
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_BATCH_BYTES = 32 << 20
_READ_BYTES = 1 << 20


def unzip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``zip_bytes`` with the extracted content columns, splitting batches by uncompressed size."""
    for batch in batches:
        passthrough = batch.drop_columns("zip_bytes")
        contents, uncompressed_bytes = [], 0
        for end, archive in enumerate(batch.column("zip_bytes"), start=1):
            contents.append(_unzip(archive.as_py()))
            uncompressed_bytes += contents[-1].get("sheet_bytes", 0)
            if uncompressed_bytes >= _BATCH_BYTES or end == len(batch):
                result = passthrough.slice(end - len(contents), len(contents))
                for name, arrow_type in _CONTENT_TYPES.items():
                    result = result.append_column(
                        name, pa.array([c.get(name) for c in contents], arrow_type)
                    )
                yield result
                contents, uncompressed_bytes = [], 0


def find_problems(archives: pa.Array) -> pa.Array:
    """Return each archive's error message, or null if it is readable, without retaining its content."""
    return pa.array(
        [
            _unzip(archive.as_py(), keep_sheets=False).get("problem")
            for archive in archives
        ],
        pa.string(),
    )


def _unzip(archive: bytes | None, keep_sheets: bool = True) -> dict:
    """Read every member in full to verify its checksum, collecting the CSV files if ``keep_sheets`` is set."""
    csv_contents = []
    try:
        with zipfile.ZipFile(io.BytesIO(archive or b"")) as zip_file:
            members = zip_file.infolist()
            for member in members:
                with zip_file.open(member) as stream:
                    if keep_sheets and member.filename.endswith(".csv"):
                        csv_contents.append(stream.read())
                    while stream.read(_READ_BYTES):
                        pass
    except _CORRUPT_ARCHIVE_ERRORS as error:
        return {"problem": str(error) or type(error).__name__}
    return {
        "n_members": len(members),
        "sheet_bytes": sum(map(len, csv_contents)),
        "sheets": [content.decode("utf-8", "replace") for content in csv_contents],
    }
