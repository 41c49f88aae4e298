"""Downloads: retries with an injected opener, and per-file results of the parallel fetch.

The URLs and file contents are made up for the tests; no network or server is used.
"""

from __future__ import annotations

import http.client
import io
import tempfile
from pathlib import Path

import pytest
from locuslake.sources.fetch import copy_stream, fetch_file, fetch_files


class _Reply:
    """Stands for the socket of a server's reply."""

    def __init__(self, data: bytes):
        self.data = data

    def makefile(self, mode):
        return io.BytesIO(self.data)


@pytest.mark.parametrize("announced", [7, 9])
def test_download_cut_short_fails(announced):
    response = http.client.HTTPResponse(_Reply(b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\npayload" % announced))
    response.begin()
    target = io.BytesIO()
    if announced == 7:
        assert copy_stream(response, target) == 7 and target.getvalue() == b"payload"
    else:
        with pytest.raises(EOFError, match="2 bytes missing"):
            copy_stream(response, target)


def test_fetch_copies_files_and_reports_failures(spark):
    folder = Path(tempfile.mkdtemp(prefix="locuslake-test-fetch-"))
    (folder / "a.gz").write_bytes(b"x" * 10_000)
    files = spark.createDataFrame([
        ("src-a", str(folder / "a.gz")), ("src-b", "file://" + str(folder / "missing.gz")),
    ], "source string, location string")
    got = {r.source: r for r in fetch_files(files, str(folder / "landing"), retries=2, backoff=0.0).collect()}
    assert got["src-a"].bytes == 10_000 and got["src-a"].error is None
    assert Path(got["src-a"].landed).read_bytes() == b"x" * 10_000
    assert got["src-b"].landed is None and got["src-b"].attempts == 2 and got["src-b"].error


class _BreakingServer:
    """Breaks off its first reply in the middle; later ones hold ``later``, or what is asked for of it."""

    def __init__(self, first: bytes, later: bytes, tags: tuple[str, str]):
        self.first, self.later, self.tags, self.asked = first, later, tags, []

    def __call__(self, request):
        self.asked.append(request.get_header("Range"))
        if len(self.asked) == 1:
            head, body, whole = b"200 OK", self.first[:len(self.first) // 2], self.first
        elif self.asked[-1] and request.get_header("If-range") == self.tags[1]:
            start = int(self.asked[-1].removeprefix("bytes=").removesuffix("-"))
            head, body = b"206 Partial Content\r\nContent-Range: bytes %d-/*" % start, self.later[start:]
            whole = body
        else:
            head, body, whole = b"200 OK", self.later, self.later
        tag = self.tags[len(self.asked) > 1].encode()
        reply = http.client.HTTPResponse(_Reply(b"HTTP/1.1 %s\r\nETag: %s\r\nContent-Length: %d\r\n\r\n%s" % (head, tag, len(whole), body)))
        reply.begin()
        return reply


FIRST, CHANGED = bytes(range(200)) * 50, bytes(range(100, 250)) * 70


@pytest.mark.parametrize("later,tags,asked", [
    (FIRST, ('"a"', '"a"'), [None, "bytes=5000-"]),  # only the rest is fetched
    (CHANGED, ('"a"', '"b"'), [None, "bytes=5000-"]),  # another version by now: fetched whole
    (FIRST, ('W/"a"', 'W/"a"'), [None, None]),  # no exact version: fetched whole
])
def test_broken_download_goes_on_where_it_ended(tmp_path, later, tags, asked):
    server = _BreakingServer(FIRST, later, tags)
    target = tmp_path / "landing" / "a.gz"
    assert fetch_file("https://files.example.org/a.gz", str(target), backoff=0.0, opener=server) == (len(later), 2, None)
    assert target.read_bytes() == later and server.asked == asked
