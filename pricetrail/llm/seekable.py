"""Read and write token files in the Zstandard seekable format, with one frame per document.

    one frame per document      token ids, as little-endian unsigned integers
    a skippable frame           bytes per token id (u32), then the non-null document ids (i64)
    a skippable frame           the seek table: for each frame above, its compressed size,
                                decompressed size and the low 32 bits of its content's XXH64 (u32
                                each); then the frame count (u32), checksum flag and magic number

Any Zstandard tool can decompress the file to a flat sequence of token ids.
"""

import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from pricetrail.errors import PricetrailError
from pricetrail.llm.ragged import lengths_to_offsets

# Magic numbers of the Zstandard frame format and its seekable extension.
_DOCUMENTS_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80

_HEADER, _FOOTER, _WIDTH = "<II", "<IBI", "<I"
_HEADER_BYTES, _FOOTER_BYTES, _WIDTH_BYTES = map(
    struct.calcsize, (_HEADER, _FOOTER, _WIDTH)
)
_ENTRY_BYTES = 12


class CorruptFileError(PricetrailError):
    """Raised when a token file is truncated or inconsistent with its seek table."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(payload)) + payload


class FrameWriter:
    """Appends documents to a stream. Documents with a null id must be added last."""

    def __init__(self, sink: pa.NativeFile, id_bytes: int, level: int):
        self._sink, self._id_bytes = sink, id_bytes
        self._compressor = zstandard.ZstdCompressor(level)
        self._table = array("I")
        self._doc_ids = array("q")
        self.n_documents = self.n_tokens = 0

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        content = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._frame(self._compressor.compress(content), content)
        if doc_id is not None:
            self._doc_ids.append(doc_id)
        self.n_documents += 1
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        metadata = (
            struct.pack(_WIDTH, self._id_bytes)
            + np.array(self._doc_ids, "<i8").tobytes()
        )
        self._frame(_build_skippable_frame(_DOCUMENTS_MAGIC, metadata), b"")
        footer = struct.pack(
            _FOOTER, self.n_documents + 1, _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        seek_table = np.array(self._table, "<u4").tobytes()
        self._sink.write(_build_skippable_frame(_SEEK_TABLE_MAGIC, seek_table + footer))

    def _frame(self, frame: bytes, content: bytes) -> None:
        self._sink.write(frame)
        self._table.extend((len(frame), len(content), _checksum(content)))


class FrameReader:
    """Loads the seek table and metadata from the end of a file, then reads frames on demand.

    Documents are indexed in file order. `starts` holds each document's token offset, followed by
    the total token count.
    """

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        n_frames, flags, magic = struct.unpack(_FOOTER, self._last(_FOOTER_BYTES))
        if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC):
            raise CorruptFileError("The file doesn't end in a seek table.")
        seek_table = self._last(_HEADER_BYTES + n_frames * _ENTRY_BYTES + _FOOTER_BYTES)
        entries = np.frombuffer(seek_table, "<u4", 3 * n_frames, _HEADER_BYTES).reshape(
            -1, 3
        )
        self._positions = lengths_to_offsets(entries[:, 0])
        self._checksums = entries[:, 2]
        if not n_frames or self._positions[-1] + len(seek_table) != source.size():
            raise CorruptFileError(
                "The seek table doesn't add up to the size of the file."
            )

        metadata = self._between(n_frames - 1, n_frames)[_HEADER_BYTES:]
        (id_bytes,) = struct.unpack_from(_WIDTH, metadata)
        self._dtype = np.dtype(f"<u{id_bytes}")
        non_null_ids = pa.array(np.frombuffer(metadata[_WIDTH_BYTES:], "<i8"))
        self.doc_ids = pa.concat_arrays(
            [non_null_ids, pa.nulls(n_frames - 1 - len(non_null_ids), pa.int64())]
        )
        self.starts = lengths_to_offsets(entries[:-1, 1]) // id_bytes

    def _last(self, size: int) -> bytes:
        if size > self._source.size():
            raise CorruptFileError("The file is shorter than its seek table.")
        return self._source.read_at(size, self._source.size() - size)

    def _between(self, start_frame: int, stop_frame: int) -> bytes:
        offset = int(self._positions[start_frame])
        return self._source.read_at(int(self._positions[stop_frame]) - offset, offset)

    def read(self, indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield checksum-verified token ids per document, coalescing reads of adjacent frames."""
        for run in filter(
            len, np.split(indices, np.flatnonzero(np.diff(indices) != 1) + 1)
        ):
            data = memoryview(self._between(run[0], run[-1] + 1))
            offsets = (
                self._positions[run[0] : run[-1] + 2] - self._positions[run[0]]
            ).tolist()
            for frame_idx, start, end in zip(run.tolist(), offsets, offsets[1:]):
                try:
                    content = self._decompressor.decompress(data[start:end])
                except zstandard.ZstdError as error:
                    raise CorruptFileError(
                        f"Frame {frame_idx} can't be decompressed."
                    ) from error
                if _checksum(content) != self._checksums[frame_idx]:
                    raise CorruptFileError(f"Frame {frame_idx} fails its checksum.")
                yield np.frombuffer(content, self._dtype)
