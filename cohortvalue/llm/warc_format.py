"""Serialize and parse WARC 1.1 records and their IIPC-specified Zstandard container."""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

# A file's dictionary is stored in a skippable frame, whose header consists of a magic number and a length.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_FRAME_HEADER = struct.Struct("<II")
_BLANK_LINE = b"\r\n\r\n"
_MIN_TRAINING_RECORDS = 32


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: Mapping[str, str]
    block: bytes

    def http_message(self) -> tuple[Mapping[str, str], bytes]:
        """Return the HTTP headers and payload. For a non-HTTP record, the whole block is the payload."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return {}, self.block
        header, _, payload = self.block.partition(_BLANK_LINE)
        return _fields(header.split(b"\r\n")[1:]), payload


def serialize(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one record, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream. Raises ``ValueError`` on a malformed or truncated record."""
    while version := stream.readline():
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line)
        fields = _fields(lines)
        if not version.startswith(b"WARC/") or "content-length" not in fields:
            raise ValueError(f"Not the head of a WARC record: {version[:40]!r}")
        block = stream.read(int(fields["content-length"]))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(
                f"Record {fields.get('warc-record-id')} does not end where its length says"
            )
        yield Record(fields, block)


def _fields(lines: Sequence[bytes]) -> dict[str, str]:
    pairs = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def train_dictionary(records: Sequence[bytes], max_bytes: int, level: int) -> bytes:
    """Train a dictionary of at most ``max_bytes`` on one or more records, repeated if the trainer needs more."""
    samples = list(records) * -(-_MIN_TRAINING_RECORDS // len(records))
    return zstandard.train_dictionary(
        max_bytes, samples, k=min(max_bytes, 1024), d=8, level=level
    ).as_bytes()


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the first frame of a file, which contains the compressed dictionary."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return _FRAME_HEADER.pack(DICTIONARY_FRAME_MAGIC, len(compressed)) + compressed


def create_record_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """Create a compressor that writes one frame per record, including its size, checksum and dictionary ID."""
    return zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )


def open_decompressor(file: BinaryIO) -> zstandard.ZstdDecompressor:
    """Create a decompressor using the file's embedded dictionary, if any. The file must be positioned at offset 0."""
    magic, length = _FRAME_HEADER.unpack(
        file.read(_FRAME_HEADER.size).ljust(_FRAME_HEADER.size, b"\0")
    )
    if magic != DICTIONARY_FRAME_MAGIC:
        return zstandard.ZstdDecompressor()
    dictionary = file.read(length)
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.ZstdDecompressor().stream_reader(dictionary).read()
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def decompress_records(
    decompressor: zstandard.ZstdDecompressor, frames: BinaryIO
) -> Iterator[Record]:
    """Lazily decompress and parse the records in a stream of consecutive frames."""
    return parse(
        io.BufferedReader(
            decompressor.stream_reader(frames, read_across_frames=True, closefd=False)
        )
    )
