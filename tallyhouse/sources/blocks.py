"""Executor-side readers for text file blocks. A block contains the lines that start within a byte range."""

import re
import zlib

from pyarrow import NativeFile
from pyarrow.fs import FileSystem

FILE_CHANGED_MESSAGE = "a file changed or vanished while it was loaded"

_NON_BLANK_LINE = re.compile(rb"^[^\S\n]*+\S.*", re.MULTILINE)
_READ_AHEAD_BYTES = 1 << 16


def scan_block_metadata(system: FileSystem, block: dict) -> dict:
    """Return the block's byte offsets, checksum, line counts and first non-blank line, or an `error`."""
    try:
        with system.open_input_file(block["path"]) as file:
            if block["may_be_archive"] and file.read_at(2, 0) == b"PK":
                return {"is_archive": True, "error": "this is a workbook, not text"}
            start, stop = (
                _find_line_start(file, block[bound], block["size"])
                for bound in ("start", "stop")
            )
            content = file.read_at(stop - start, start)
        content.decode()
    except OSError as error:
        return {"error": str(error)}
    except UnicodeDecodeError as error:
        return {"error": f"the text is not UTF-8 at byte {start + error.start}"}
    first_match = _NON_BLANK_LINE.search(content)
    return {
        "start": start,
        "stop": stop,
        "checksum": zlib.crc32(content),
        "line_ends": content.count(b"\n"),
        "filled_lines": sum(
            1 for line in content.split(b"\n") if line and not line.isspace()
        ),
        "first_line": first_match and first_match[0].removesuffix(b"\r").decode(),
        "first_no": first_match and content.count(b"\n", 0, first_match.start()) + 1,
    }


def text(system: FileSystem, block: dict) -> bytes:
    """Read the block's bytes and verify them against the checksum from `scan_block_metadata`."""
    try:
        with system.open_input_file(block["path"]) as file:
            content = file.read_at(block["stop"] - block["start"], block["start"])
    except OSError as error:
        raise OSError(f"{FILE_CHANGED_MESSAGE}: {error}") from error
    if zlib.crc32(content) != block["checksum"]:
        raise OSError(f"{FILE_CHANGED_MESSAGE}: {block['path']}")
    return content


def _find_line_start(file: NativeFile, offset: int, size: int) -> int:
    """Return the offset of the first line starting at or after `offset`, or the file size if there is none."""
    while 0 < offset < size:
        if (
            newline_index := file.read_at(_READ_AHEAD_BYTES, offset - 1).find(b"\n")
        ) >= 0:
            return min(offset + newline_index, size)
        offset += _READ_AHEAD_BYTES
    return min(offset, size)
