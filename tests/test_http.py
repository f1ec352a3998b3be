"""Test the HTTP transport with fake sockets. All hosts and tokens are dummy values."""

import http.client
import io

import pytest

from metricroll.sinks import sender as sender_module
from metricroll.sinks.sender import Sender
from metricroll.sinks.transports import (
    Response,
    HttpTransport,
    Request,
    open_connection,
)

REQUEST = Request("key-1", '["é"]'.encode(), 1, {})


class FakeSocket:
    """Socket test double that records written bytes and replays scripted responses or exceptions."""

    def __init__(self, *responses):
        self.answers = list(responses)
        self.written = b""
        self.connections = []

    def connect(self, scheme, host, timeout):
        self.connections.append((scheme, host, timeout))
        connection = http.client.HTTPConnection(host)
        connection.sock, connection.auto_open = self, 0
        return connection

    def sendall(self, data):
        if isinstance(self.answers[0], Exception):
            raise self.answers.pop(0)
        self.written += data

    def makefile(self, _mode):
        return io.BytesIO(self.answers.pop(0))

    def close(self):
        pass


def make_http_response(status, body=b"", header=""):
    return (
        f"HTTP/1.1 {status} -\r\n{header}Content-Length: {len(body)}\r\n\r\n".encode()
        + body
    )


def test_posts_json_with_token_and_reuses_connection():
    sock = FakeSocket(make_http_response(200, b"ok"), make_http_response(202))
    transport = HttpTransport(
        "https://metrics.invalid:8443/v1?a=b",
        "made up",
        timeout=5,
        connect=sock.connect,
    )
    assert [transport.post(REQUEST), transport.post(REQUEST)] == [
        Response(200, b"ok"),
        Response(202),
    ]
    assert sock.connections == [("https", "metrics.invalid:8443", 5)]
    assert sock.written.startswith(b"POST /v1?a=b&token=made+up HTTP/1.1\r\n")
    assert (
        b"Content-Type: application/json\r\nIdempotency-Key: key-1\r\n\r\n"
        + REQUEST.body
        in sock.written
    )


def test_token_can_be_sent_in_bearer_header():
    sock = FakeSocket(make_http_response(200))
    HttpTransport(
        "http://metrics.invalid", "made-up", token_parameter=None, connect=sock.connect
    ).post(REQUEST)
    assert (
        sock.written.startswith(b"POST / HTTP/1.1")
        and b"Authorization: Bearer made-up\r\n" in sock.written
    )


def test_token_is_redacted_from_responses_and_errors():
    sock = FakeSocket(
        make_http_response(401, b"made-up is unknown \xff"),
        TimeoutError("timed out at ?token=made-up"),
    )
    transport = HttpTransport(
        "https://metrics.invalid/?token=made-up", connect=sock.connect
    )
    assert transport.post(REQUEST) == Response(401, "*** is unknown �".encode())
    assert transport.post(REQUEST) == Response(None, b"TimeoutError")
    assert "made-up" not in repr(Sender(transport))


def test_retries_with_backoff_and_reconnects_up_to_max_attempts(monkeypatch):
    delays = []
    monkeypatch.setattr(sender_module.time, "sleep", delays.append)
    sock = FakeSocket(
        ConnectionResetError(),
        make_http_response(429, header="Retry-After: 7\r\n"),
        make_http_response(302),
        b"junk\r\n",
        make_http_response(200),
    )
    sender = Sender(
        HttpTransport("https://metrics.invalid", connect=sock.connect), attempts=4
    )
    attempts = [
        (attempt, response.status)
        for attempt, response in sender.post_with_retries("key", b"[]", {}, tried=3)
    ]
    assert attempts == [(4, None), (5, 429), (6, 302), (7, None)]
    assert delays == [1, 7, 4]
    assert len(sock.connections) == 2


def test_https_opens_tls_connection_with_timeout():
    connection = open_connection("https", "metrics.invalid", 9)
    assert (
        isinstance(connection, http.client.HTTPSConnection) and connection.timeout == 9
    )


@pytest.mark.parametrize(
    "url",
    [
        "ftp://metrics.invalid",
        "metrics.invalid",
        "https://user:made-up@metrics.invalid",
    ],
)
def test_invalid_url_is_rejected_and_omitted_from_error(url):
    with pytest.raises(ValueError) as exc_info:
        HttpTransport(url)
    assert "invalid" not in str(exc_info.value)


def test_retries_stop_when_retry_after_exceeds_max_delay(monkeypatch):
    monkeypatch.setattr(sender_module.time, "sleep", pytest.fail)
    sock = FakeSocket(
        make_http_response(429, header="Retry-After: 301\r\n"), make_http_response(200)
    )
    sender = Sender(HttpTransport("https://metrics.invalid", connect=sock.connect))
    assert [
        response.status
        for _, response in sender.post_with_retries("key", b"[]", {}, tried=0)
    ] == [429]
