"""Read a byte range of a CSV file within a Spark task.

Ranges are aligned to line boundaries, as in Spark's built-in readers. Because quoted values can
span lines, a task must be told whether its split starts inside one. It then reads the records that
start in its range, continuing past the end to complete the last record.
"""

import csv
import io
import math
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple, TextIO

import pyarrow as pa
from pyarrow import csv as arrow_csv

from cartilha.errors import MalformedCsvError
from cartilha.functions.text import BYTE_ORDER_MARK
from cartilha.sources.task_files import open_file

_CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}
# Parsing a block of short lines takes about twelve times its size in memory.
_BLOCK_BYTES = 1 << 20
# Treat longer values as having an unclosed quote, to limit memory usage.
_MAX_VALUE_BYTES = 256 << 20
# Latin-1 maps each byte to one character, and encodes quotes, commas and newlines as UTF-8 does.
_BYTE_ENCODING = "latin-1"
_QUOTED_VALUE = r'(?<![^,\r\n])"[^"]*+(?:""[^"]*+)*+"'
_STRAY_QUOTE = r'(?<=[^,\r\n])"'
_BALANCED_QUOTES = re.compile(rf'(?:[^"]++|{_QUOTED_VALUE}|{_STRAY_QUOTE})*+')


def infer_codec(uri: str) -> str | None:
    """Infer the compression codec from the file extension."""
    return _CODECS.get(uri.rpartition(".")[2].lower())


def ends_in_quotes(lines: str, starts_in_quotes: bool) -> bool:
    """Return whether a block of complete lines ends inside a quoted value."""
    return not _BALANCED_QUOTES.fullmatch('"' + lines if starts_in_quotes else lines)


class Split(NamedTuple):
    """A range of `size` bytes at offset `start`, or the rest of the file if `size` is None."""

    uri: str
    start: int
    size: int | None
    starts_in_quotes: bool = False

    def header(self) -> list[str]:
        """Return the column names on the first non-blank line, or an empty list for a blank file."""
        with self._open(0) as file:
            text = self._read_header(file).encode(_BYTE_ENCODING).decode()
        records = list(
            csv.reader(io.StringIO(text.removeprefix(BYTE_ORDER_MARK), newline=""))
        )
        return records[-1] if _has_content(text) else []

    def quote_outcomes(self) -> list[bool]:
        """Return whether the next split starts in quotes, indexed by whether this one does."""
        states = [False, True]
        with self._open(self.start) as file:
            remaining = self.size - len(self._skip(file))
            while remaining >= 0 and (
                lines := file.read(min(remaining, _BLOCK_BYTES)) + file.readline()
            ):
                transition = {
                    state: ends_in_quotes(lines, state) for state in set(states)
                }
                states, remaining = [
                    transition[state] for state in states
                ], remaining - len(lines)
        return states

    def rows(self, columns: Sequence[str]) -> Iterator[pa.RecordBatch]:
        """Yield `columns` as strings, matched case-insensitively. Missing columns are null."""
        if header := [name.lower() for name in self.header()]:
            for records in self._records():
                yield from self._parse(records, header, columns).to_batches()

    @contextmanager
    def _open(self, position: int) -> Iterator[TextIO]:
        with open_file(self.uri) as raw_file:
            raw_file.seek(position)
            stream = pa.input_stream(
                raw_file, infer_codec(self.uri), buffer_size=1 << 16
            )
            yield io.TextIOWrapper(stream, _BYTE_ENCODING, newline="")

    def _skip(self, file: TextIO) -> str:
        """Consume and return the line read by the previous split, or the file's byte order mark."""
        if self.start:
            return file.readline()
        bom = BYTE_ORDER_MARK.encode().decode(_BYTE_ENCODING)
        with self._open(0) as peek_file:
            return file.read(len(bom)) if peek_file.read(len(bom)) == bom else ""

    def _read_header(self, file: TextIO) -> str:
        text = ""
        while not _has_content(text.encode(_BYTE_ENCODING).decode()) and (
            line := file.readline()
        ):
            text += line
        decoded_header = (
            text.encode(_BYTE_ENCODING).decode().removeprefix(BYTE_ORDER_MARK)
        )
        return text + self._rest_of_record(file, ends_in_quotes(decoded_header, False))

    def _rest_of_record(self, file: TextIO, in_quotes: bool) -> str:
        buffer = io.StringIO(newline="")
        while in_quotes:
            line = file.readline()
            if not buffer.write(line) or buffer.tell() > _MAX_VALUE_BYTES:
                raise MalformedCsvError(f"a quote is never closed in {self.uri}")
            in_quotes = ends_in_quotes(line, True)
        return buffer.getvalue()

    def _records(self) -> Iterator[str]:
        with self._open(0) as file:
            header_end = len(self._read_header(file))
        with self._open(self.start) as file:
            position = self.start + len(self._skip(file))
            position += len(self._rest_of_record(file, self.starts_in_quotes))
            position += len(file.read(max(header_end - position, 0)))
            remaining = (
                math.inf if self.size is None else self.start + self.size - position
            )
            while remaining >= 0 and (
                lines := file.read(min(remaining, _BLOCK_BYTES)) + file.readline()
            ):
                records = lines + self._rest_of_record(
                    file, ends_in_quotes(lines, False)
                )
                remaining -= len(records)
                yield records

    def _parse(
        self, records: str, header: list[str], columns: Sequence[str]
    ) -> pa.Table:
        padded_rows = []

        def pad_row(row: arrow_csv.InvalidRow) -> str:
            missing_count = row.expected_columns - row.actual_columns
            padded_rows.append(row.text + "," * missing_count)
            return "skip" if missing_count > 0 else "error"

        def parse_block(content: bytes) -> pa.Table:
            # Prepend a blank line so Arrow does not mistake leading data for a byte order mark.
            content = b"\n" + content
            return arrow_csv.read_csv(
                pa.BufferReader(content),
                arrow_csv.ReadOptions(
                    column_names=header, use_threads=False, block_size=len(content)
                ),
                arrow_csv.ParseOptions(
                    newlines_in_values=True, invalid_row_handler=pad_row
                ),
                arrow_csv.ConvertOptions(
                    column_types={name.lower(): pa.string() for name in columns},
                    include_columns=[name.lower() for name in columns],
                    include_missing_columns=True,
                ),
            )

        try:
            complete_table = parse_block(records.encode(_BYTE_ENCODING))
        except pa.ArrowInvalid as error:
            raise MalformedCsvError(f"{self.uri}: {error}") from error
        padded_table = parse_block("\n".join(padded_rows).encode())
        return pa.concat_tables([complete_table, padded_table]).rename_columns(columns)


def _has_content(text: str) -> bool:
    return bool(text.removeprefix(BYTE_ORDER_MARK).strip(" \t\r\n"))
