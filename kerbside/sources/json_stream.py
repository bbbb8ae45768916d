"""Reads one JSON envelope ``{"sensordata": [...]}`` piece by piece, however long it is."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

RECORDS = "sensordata"
_SPACE = re.compile(r"[ \t\n\r]*")


def _reject(name: str):
    raise ValueError(f"{name} is not JSON")


# Numbers stay text: only the grammar is checked.
_DECODER = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_reject)


class EnvelopeReader:
    """Takes a document's text in pieces and gives the texts of its records as soon as they are complete.

    Only the record or other value under way is held. ``error`` tells why the text is not exactly one JSON
    document. Where the records' key comes twice the later array counts: ``array`` numbers them.
    """

    def __init__(self):
        self.text, self.at, self.retry = "", 0, 0
        self.state = self._start
        self.array, self.pos, self.error = 0, 0, None

    def read(self, piece: str, last: bool = False) -> Iterator[tuple[int, int, str]]:
        """(array, position, text) of each record that ``piece`` completes; ``last`` ends the document."""
        if self.error:
            return
        self.text += piece
        if len(self.text) < self.retry and not last:
            return  # a long value: wait until much more of it is there
        try:
            while True:
                self.at = _SPACE.match(self.text, self.at).end()
                if self.at == len(self.text):
                    break
                record = self.state(self.text[self.at])
                if record is not None:
                    yield self.array, self.pos, record
                    self.pos += 1
        except json.JSONDecodeError as exc:
            if last or (exc.pos < len(self.text) and not exc.msg.startswith("Unterminated string")):
                self.error = f"{exc.msg} in {self.text[exc.pos:exc.pos + 40]!r}"
        except (ValueError, RecursionError) as exc:
            self.error = str(exc)
        self.text, self.at = self.text[self.at:], 0
        self.retry = len(self.text) * 3 // 2
        if last and not self.error and self.state != self._end:
            self.error = "the document ends too early"

    def _value(self) -> str:
        _, end = _DECODER.raw_decode(self.text, self.at)
        text, self.at = self.text[self.at:end], end
        return text

    def _take(self, found: str, wanted: str) -> None:
        if found not in wanted:
            raise ValueError(f"{found!r} where one of {wanted!r} belongs")
        self.at += 1

    def _start(self, c: str) -> None:
        if c == "{":
            self.at += 1
            self.state = self._first_key
        else:
            self._value()
            self.state = self._end

    def _end(self, c: str) -> None:
        raise ValueError(f"{c!r} after the end of the document")

    def _first_key(self, c: str) -> None:
        if c == "}":
            self.at += 1
            self.state = self._end
        else:
            self._key(c)

    def _key(self, c: str) -> None:
        if c != '"':
            raise ValueError(f"{c!r} where a key belongs")
        key = json.loads(self._value())
        self.state = self._colon_before_records if key == RECORDS else self._colon

    def _colon(self, c: str) -> None:
        self._take(c, ":")
        self.state = self._member

    def _colon_before_records(self, c: str) -> None:
        self._take(c, ":")
        self.array, self.pos = self.array + 1, 0
        self.state = self._records

    def _records(self, c: str) -> None:
        if c == "[":
            self.at += 1
            self.state = self._first_record
        else:
            self._member(c)

    def _member(self, c: str) -> None:
        self._value()
        self.state = self._after_member

    def _after_member(self, c: str) -> None:
        self._take(c, ",}")
        self.state = self._key if c == "," else self._end

    def _first_record(self, c: str) -> str | None:
        if c != "]":
            return self._record(c)
        self.at += 1
        self.state = self._after_member
        return None

    def _record(self, c: str) -> str:
        text = self._value()
        self.state = self._after_record
        return text

    def _after_record(self, c: str) -> None:
        self._take(c, ",]")
        self.state = self._record if c == "," else self._after_member
