"""Split a stream of CSV text into records in linear time, regardless of record length."""

import re
from collections.abc import Callable, Iterable, Iterator

# A quote opens a quoted cell only at the start of a cell; anywhere else it is a literal character.
_QUOTED = re.compile(r'"(?<![^,\n]")[^"]*+(?:""[^"]*+)*+"')
_RECORD = re.compile(rf'[^"\n]*+(?:(?:{_QUOTED.pattern}|(?<=[^,\n])")[^"\n]*+)*+')
_LINE_OR_REST = re.compile(rf"{_RECORD.pattern}\n|.+", re.DOTALL)

# Parser states carried between blocks. Each is a character that restores the state when prepended to a block.
_IN_QUOTES = '"'
_QUOTE_WOULD_OPEN = ","
_IN_PLAIN_CELL = "x"

# Once a buffered record exceeds this size, a separate streaming pass checks the file for an unclosed quote.
LOOK_AHEAD_CHARS = 16 * 1024 * 1024
LONGEST_SPARK_STRING = 2**31 - 1


class MalformedCsvError(Exception):
    """The CSV has no header, an unclosed quote, or a record with more cells than the header."""


class RecordTooLargeError(Exception):
    """A record exceeds Spark's string size limit. This is not a data error, so it fails the task."""


def _split_block(state: str, text: str) -> tuple[list[str], str]:
    """Split a block into lines and return them with the new parser state.

    The first line may continue from the previous block, and the last line is incomplete.
    """
    lines = _LINE_OR_REST.findall(state + text + _IN_PLAIN_CELL)
    remainder = lines[-1] = lines[-1][:-1]
    lines[0] = lines[0][1:]
    if not _RECORD.fullmatch(remainder):
        return lines, _IN_QUOTES
    return lines, (
        _IN_PLAIN_CELL if _RECORD.fullmatch(remainder + '"') else _QUOTE_WOULD_OPEN
    )


def _check_quotes_close(blocks: Iterable[str], state: str = _QUOTE_WOULD_OPEN) -> None:
    for text in blocks:
        state = _split_block(state, text)[1]
    if state == _IN_QUOTES:
        raise MalformedCsvError("A quote is never closed")


def _strip_line_endings(lines: list[str]) -> list[str]:
    return [record for line in lines if (record := line[:-1].removesuffix("\r"))]


def _split_records(
    blocks: Iterable[str], reopen_stream: Callable[[], Iterable[str]]
) -> Iterator[list[str]]:
    """Split the text on line endings outside quotes, skipping empty lines."""
    state = _QUOTE_WOULD_OPEN
    buffer = []
    n_buffered = 0
    quotes_checked = False
    for text in blocks:
        (*lines, remainder), state = _split_block(state, text)
        if lines:
            lines[0], buffer, n_buffered = "".join([*buffer, lines[0]]), [], 0
            yield _strip_line_endings(lines)
        buffer.append(remainder)
        n_buffered += len(remainder)
        if n_buffered > LOOK_AHEAD_CHARS and not quotes_checked:
            _check_quotes_close(reopen_stream())
            quotes_checked = True
        if n_buffered > LONGEST_SPARK_STRING:
            raise RecordTooLargeError(
                f"A record is longer than the {LONGEST_SPARK_STRING} bytes of a Spark string"
            )
    _check_quotes_close([], state)
    yield _strip_line_endings(["".join([*buffer, "\r\n"])])


def _count_cells(record: str) -> int:
    return _QUOTED.sub("", record).count(",") + 1


def iter_validated_records(
    blocks: Iterable[str], reopen_stream: Callable[[], Iterable[str]]
) -> Iterator[list[str]]:
    """Yield batches of records, header first, and raise if any record has more cells than the header.

    ``reopen_stream`` must return the same text again from the beginning.
    """
    n_columns = 0
    for records in filter(None, _split_records(blocks, reopen_stream)):
        n_columns = n_columns or _count_cells(records[0])
        if any(
            text.count(",") >= n_columns and _count_cells(text) > n_columns
            for text in records
        ):
            raise MalformedCsvError(
                f"A record has more than the header's {n_columns} cells"
            )
        yield records
    if not n_columns:
        raise MalformedCsvError("The file has no header")
