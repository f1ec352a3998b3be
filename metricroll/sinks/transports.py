"""Transports for the metrics receiver. Each sending task gets its own copy and uses it from a single thread."""

from __future__ import annotations

import http.client
import sys
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import parse_qsl, quote_plus, urlencode, urlsplit

from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SECRET_WORDS = ("token", "key", "secret", "password")


@dataclass(frozen=True)
class Request:
    """One attempt to deliver a batch.

    Attributes:
        key: the idempotency key, shared by all attempts for this batch so the receiver can deduplicate retries.
        attempt: the 1-based attempt number, preserved across restarts.
        batch: the batch's other columns in the outbox, such as ``batch_no``.
    """

    key: str
    body: bytes = field(repr=False)
    attempt: int
    batch: Mapping[str, Any]
    content_type: str = "application/json"


@dataclass(frozen=True)
class Response:
    """An HTTP status (``None`` if there was no response), the UTF-8 response body and the ``Retry-After`` delay."""

    status: int | None
    text: bytes = b""
    retry_after: float = 0.0

    @property
    def accepted(self) -> bool:
        """Whether the status is 2xx."""
        return self.status is not None and 200 <= self.status <= 299


class Transport(ABC):
    """Base class for sending requests to a receiver."""

    @abstractmethod
    def post(self, request: Request) -> Response:
        """Send the request once. Network and receiver failures are returned as a ``Response``, not raised."""

    def close(self) -> None:
        """Release any resources opened by ``post``."""


@dataclass
class EchoTransport(Transport):
    """A fake receiver for dry runs that makes no network calls.

    It echoes the request body, so the receipts contain exactly what a real receiver would have been sent. Requests
    matching the ``refuses`` predicate get the ``refusal`` status.
    """

    refuses: Callable[[Request], bool] | None = None
    refusal: int = 503

    def post(self, request: Request) -> Response:
        if self.refuses is not None and self.refuses(request):
            return Response(self.refusal)
        return Response(200, request.body)


def open_connection(
    scheme: str, host: str, timeout: float
) -> http.client.HTTPConnection:
    """Create a connection to ``host``, with certificate verification for HTTPS."""
    connection_type = (
        http.client.HTTPSConnection if scheme == "https" else http.client.HTTPConnection
    )
    return connection_type(host, timeout=timeout)


class HttpTransport(Transport):
    """Posts over one keep-alive connection per task. Redirects are not followed, to avoid leaking the token.

    The token is sent as the query parameter ``token_parameter``, or as a bearer header if that is ``None``. It may
    also be part of ``url``. It is redacted from responses because they are persisted.
    """

    def __init__(
        self,
        url: str,
        token: str | None = None,
        *,
        token_parameter: str | None = "token",
        timeout: float = 60.0,
        connect: Callable[
            [str, str, float], http.client.HTTPConnection
        ] = open_connection,
    ) -> None:
        parts = urlsplit(url)
        if (
            parts.scheme not in ("http", "https")
            or not parts.hostname
            or parts.username
        ):
            raise ValueError(
                "the receiver's url must be http or https, with a host and without a login"
            )
        if token and not (token.isascii() and token.isprintable()):
            raise ValueError("the receiver's token must be one line of ASCII")
        query = parse_qsl(parts.query, keep_blank_values=True)
        secrets = [
            token,
            *(
                value
                for name, value in query
                if any(word in name.lower() for word in _SECRET_WORDS)
            ),
        ]
        if token and token_parameter:
            query.append((token_parameter, token))

        self._address = (parts.scheme, parts.netloc, timeout)
        self._target = (parts.path or "/") + (f"?{urlencode(query)}" if query else "")
        self._headers = (
            {"Authorization": f"Bearer {token}"}
            if token and not token_parameter
            else {}
        )
        self._secrets = [
            variant.encode()
            for secret in secrets
            if secret
            for variant in (secret, quote_plus(secret))
        ]
        self._connect = connect
        self._connection: http.client.HTTPConnection | None = None

    def __repr__(self) -> str:
        return f"HttpTransport({self._address[0]}://{self._address[1]})"

    def post(self, request: Request) -> Response:
        headers = {
            **self._headers,
            "Content-Type": request.content_type,
            "Idempotency-Key": request.key,
        }
        try:
            self._connection = self._connection or self._connect(*self._address)
            self._connection.request("POST", self._target, request.body, headers)
            response = self._connection.getresponse()
            body = response.read()
        except (OSError, http.client.HTTPException) as error:
            self.close()
            # The error message could contain the URL, so return only the exception type.
            return Response(None, type(error).__name__.encode())

        for secret in self._secrets:
            body = body.replace(secret, b"***")
        retry_header = response.getheader("Retry-After", "").strip()
        retry_after = float(retry_header) if retry_header.isdecimal() else 0
        return Response(
            response.status, body.decode(errors="replace").encode(), retry_after
        )

    def close(self) -> None:
        if self._connection is not None:
            self._connection.close()
            self._connection = None
