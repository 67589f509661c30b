"""Extract the raw text of each record from a single input file, on an executor.

Spark's built-in readers tolerate corruption: the XML reader continues past it, and the JSON reader
ignores anything after the first value. These extractors instead raise `CorruptFileError` at the
first error, after yielding any records that remain valid. Both read in chunks, so memory use scales
with the longest record rather than the file size.
"""

import bz2
import codecs
import gzip
import io
import json
import lzma
import math
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from typing import NamedTuple
from xml.parsers import expat
from xml.sax.saxutils import XMLGenerator

import pyarrow as pa

CHUNK_BYTES = 2**20
COMPRESSED_EXTENSIONS = (".gz", ".bz2", ".xz", ".zst")
# A JSON file with more record text than this is read twice rather than buffered during validation.
HELD_CHARACTERS = 2**22

# A JSON value or error this close to the end of the buffer may be a truncated token.
_TOKEN_MARGIN = 16
_JSON_WHITESPACE = re.compile(r"[ \t\n\r]*")
_DECLARED_ENTITY = re.compile(r"&(?!#|(?:amp|lt|gt|quot|apos);)")


class CorruptFileError(Exception):
    """Raised when the rest of a file cannot be decompressed or parsed."""


class Record(NamedTuple):
    """A record's raw text, plus a `standalone` form if it uses entities declared in its file."""

    raw: str
    standalone: str | None = None


class _StorageReader(io.RawIOBase):
    """A file stream whose storage errors fail the task instead of being reported as corruption."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._position = file, 0

    def readable(self) -> bool:
        return True

    def read(self, size: int = CHUNK_BYTES) -> bytes:
        size = min(size, self._file.size() - self._position)
        try:
            chunk = self._file.read_at(size, self._position)
        except OSError as error:
            raise RuntimeError(
                f"A delivered file could not be read: {error}"
            ) from error
        self._position += len(chunk)
        return chunk


@dataclass(frozen=True)
class _DecompressedChunks:
    file: pa.NativeFile
    name: str

    def __iter__(self) -> Iterator[bytes]:
        stream = _StorageReader(self.file)
        codec = {"gz": gzip, "bz2": bz2, "xz": lzma}.get(self.name.rpartition(".")[2])
        if self.name.endswith(".zst"):
            stream = pa.CompressedInputStream(pa.PythonFile(stream, "r"), "zstd")
        # Unlike read, read1 returns the data decompressed so far before raising on corruption.
        read = codec.open(stream).read1 if codec else stream.read
        try:
            while chunk := read(CHUNK_BYTES):
                yield chunk
        except (EOFError, OSError, zlib.error, lzma.LZMAError) as error:
            raise CorruptFileError(f"can't be unpacked: {error}") from error


def decompress_chunks(content: pa.Buffer | pa.NativeFile, name: str) -> Iterable[bytes]:
    """Return a file's bytes as re-iterable chunks, decompressed according to its extension."""
    file = content if isinstance(content, pa.NativeFile) else pa.BufferReader(content)
    return _DecompressedChunks(file, name)


def cut_json(items: str, chunks: Iterable[bytes]) -> Iterator[Record]:
    """Extract the elements of the array named by `items` from a top-level JSON object.

    The whole file is validated before any record is returned, so the `chunks` of a large file are
    iterated twice.
    """
    scanner, elements, total_chars = _JsonScanner(chunks), [], 0
    try:
        for element in scanner.elements_of(items):
            total_chars += len(element)
            if total_chars <= HELD_CHARACTERS:
                elements.append((scanner.lists, element))
    except json.JSONDecodeError as error:
        error_offset = scanner.dropped + error.pos
        raise CorruptFileError(
            f"is not JSON: {error.msg}, character {error_offset}"
        ) from error
    except (ValueError, RecursionError) as error:
        raise CorruptFileError(f"is not JSON: {error}") from error
    if total_chars > HELD_CHARACTERS:
        second_pass = _JsonScanner(chunks)
        elements = (
            (second_pass.lists, element) for element in second_pass.elements_of(items)
        )
    # If the key is duplicated, use its last occurrence.
    return (
        Record(element)
        for occurrence, element in elements
        if occurrence == scanner.lists
    )


class _JsonScanner:
    """Scans the outer levels of a JSON document, using the standard decoder for buffered values.

    `lists` counts occurrences of the target key so far, and `dropped` counts the characters
    discarded from the buffer.
    """

    def __init__(self, chunks: Iterable[bytes]):
        self.pieces = codecs.iterdecode(chunks, "utf-8")
        self.has_ended = False
        self.text = ""
        self.position = 0
        self.dropped = 0
        self.lists = 0
        # Keep numbers as strings to allow any length. int rejects NaN and Infinity (invalid JSON).
        self.decoder = json.JSONDecoder(
            parse_int=str, parse_float=str, parse_constant=int
        )

    def elements_of(self, name: str) -> Iterator[str]:
        if self._takes("{"):
            for _ in self._until("}"):
                is_target_key = self._key() == name
                self.lists += is_target_key
                if is_target_key and self._takes("["):
                    yield from (self._value() for _ in self._until("]"))
                else:
                    self._skip()
        else:
            self._skip()
        self._expect(not self._peek())

    def _until(self, closing: str) -> Iterator[None]:
        """Yield before each entry of the array or object that was just opened."""
        if not self._takes(closing):
            yield
            while self._takes(","):
                yield
            self._expect(self._takes(closing))

    def _key(self) -> str:
        self._expect(self._peek() == '"')
        key = json.loads(self._value())
        self._expect(self._takes(":"))
        return key

    def _skip(self) -> None:
        """Validate and discard a value, recursing into containers that extend past the buffer."""
        opening = self._peek()
        if opening not in ("[", "{"):
            self._value()
        elif self._value_at_hand() is None:
            self.position += 1
            for _ in self._until("]" if opening == "[" else "}"):
                if opening == "{":
                    self._key()
                self._skip()

    def _value(self) -> str:
        self._peek()
        while (value := self._value_at_hand()) is None:
            self._read_on()
        return value

    def _value_at_hand(self) -> str | None:
        """Consume and return the next value, or return None if it may extend past the buffer."""
        start = self.position
        safe_limit = math.inf if self.has_ended else len(self.text) - _TOKEN_MARGIN
        try:
            end = self.decoder.raw_decode(self.text, start)[1]
        except json.JSONDecodeError as error:
            if (
                len(self.text) if error.msg.startswith("Unterminated") else error.pos
            ) < safe_limit:
                raise
            return None
        if end >= safe_limit:
            return None
        self.position = end
        return self.text[start:end]

    def _peek(self) -> str:
        """Skip whitespace and return the next character without consuming it, or '' at EOF."""
        while True:
            self.position = _JSON_WHITESPACE.match(self.text, self.position).end()
            if self.position < len(self.text) or self.has_ended:
                return self.text[self.position : self.position + 1]
            self._read_on()

    def _read_on(self) -> None:
        """At least double the lookahead, so that a long value needs only a few parse attempts."""
        lookahead = [self.text[self.position :]]
        chars_needed = len(lookahead[0]) + 1
        while chars_needed > 0 and not self.has_ended:
            lookahead.append(next(self.pieces, ""))
            chars_needed, self.has_ended = (
                chars_needed - len(lookahead[-1]),
                not lookahead[-1],
            )
        self.text, self.position, self.dropped = (
            "".join(lookahead),
            0,
            self.dropped + self.position,
        )

    def _takes(self, char: str) -> bool:
        found = self._peek() == char
        self.position += found
        return found

    def _expect(self, condition: bool) -> None:
        if not condition:
            raise json.JSONDecodeError("Unexpected text", self.text, self.position)


def cut_xml(row_tag: str, chunks: Iterable[bytes]) -> Iterator[Record]:
    """Yield each outermost `row_tag` element as soon as the chunk that closes it has been read."""
    return XmlRecordExtractor(row_tag).records(chunks)


class XmlPosition(NamedTuple):
    """A record's byte offset in its file, and the start tags of its ancestor elements."""

    offset: int = 0
    ancestors: str = ""


class _StopParsing(Exception):
    """Raised to abort the parser in the middle of a chunk."""


class XmlRecordExtractor:
    """Extracts the records that start at or after `begin` and before byte offset `end`.

    Starting mid-file requires the `prolog`, which is everything before the root element. After
    extraction, `stop` holds the position of the first record beyond the range, if there is one.
    """

    def __init__(
        self,
        row_tag: str,
        begin: XmlPosition = XmlPosition(),
        end: float = math.inf,
        prolog: bytes = b"",
    ):
        self.prolog: bytes | None = None
        self.stop: XmlPosition | None = None
        self._row_tag, self._end = row_tag, end
        self._closing_tag = re.compile(rf"</{re.escape(row_tag)}\s*>".encode())
        self._parser = parser = expat.ParserCreate("utf-8")
        parser.StartElementHandler, parser.EndElementHandler = (
            self._on_root,
            self._on_end,
        )
        self._primer = prolog + begin.ancestors.encode()
        self._shift = begin.offset - len(self._primer)
        self._held, self._held_from = bytearray(), 0
        self._ancestors: list[str] = []
        self._starts: list[int] = []
        self._closed: list[str] = []

    def records(self, chunks: Iterable[bytes]) -> Iterator[Record]:
        """Yield the records in `chunks`, which must hold the file's bytes starting at `begin`."""
        corruption_error = None
        try:
            with suppress(_StopParsing):
                self._feed(self._primer)
                try:
                    for chunk in chunks:
                        self._feed(chunk)
                        yield from self._take_records()
                except CorruptFileError as error:
                    corruption_error = error
                self._feed(b"", is_last=True)
        except expat.ExpatError as error:
            error_offset = max(self._parser.ErrorByteIndex, 0) + self._shift
            reason = expat.ErrorString(error.code)
            corruption_error = corruption_error or CorruptFileError(
                f"is not XML: {reason}, byte {error_offset}"
            )
        yield from self._take_records()
        if corruption_error:
            raise corruption_error

    def _feed(self, chunk: bytes, is_last: bool = False) -> None:
        self._held += chunk
        self._parser.Parse(chunk, is_last)
        retain_from = self._starts[0] if self._starts else self._parser.CurrentByteIndex
        if self.prolog is not None and retain_from > self._held_from:
            del self._held[: retain_from - self._held_from]
            self._held_from = retain_from

    def _take_records(self) -> Iterator[Record]:
        completed, self._closed = self._closed, []
        for raw in completed:
            yield Record(
                raw, self._expanded(raw) if _DECLARED_ENTITY.search(raw) else None
            )

    def _on_root(self, tag: str, attributes: dict) -> None:
        self.prolog = bytes(self._held[: self._parser.CurrentByteIndex])
        self._parser.StartElementHandler = self._on_start
        self._on_start(tag, attributes)

    def _on_start(self, tag: str, _attributes: dict) -> None:
        if tag == self._row_tag:
            start = self._parser.CurrentByteIndex
            is_past_end = not self._starts and start + self._shift >= self._end
            # An extractor cannot resume at a record produced by entity expansion.
            if is_past_end and self._held.startswith(b"<", start - self._held_from):
                self.stop = XmlPosition(start + self._shift, "".join(self._ancestors))
                raise _StopParsing
            self._starts.append(start)
        elif not self._starts:
            self._ancestors.append(f"<{tag}>")

    def _on_end(self, tag: str) -> None:
        if tag != self._row_tag:
            if not self._starts:
                self._ancestors.pop()
            return
        start = self._starts.pop() - self._held_from
        end = self._parser.CurrentByteIndex - self._held_from
        if self._starts:
            return
        # The parser is positioned before the closing tag, after a self-closing element, or before
        # the entity reference that expands to the whole record.
        if closing_match := self._closing_tag.match(self._held, end):
            end = closing_match.end()
        elif end == start:
            end = self._held.index(b";", start) + 1
        self._closed.append(self._held[start:end].decode())

    def _expanded(self, raw: str) -> str:
        """Expand the file's declared entities in a record. External entities are never fetched."""
        output = io.StringIO()
        parser = expat.ParserCreate("utf-8")
        writer = XMLGenerator(output)
        parser.StartElementHandler = writer.startElement
        parser.EndElementHandler = writer.endElement
        parser.CharacterDataHandler = writer.characters
        try:
            parser.Parse(self.prolog + f"<_>{raw}</_>".encode(), True)
        except expat.ExpatError as error:
            raise CorruptFileError(f"is not XML: {error}") from error
        return output.getvalue().removeprefix("<_>").removesuffix("</_>")
