"""Pluggable fetchers that turn a DOI into a response."""

import gzip
import hashlib
import json
import math
import re
import socket
import string
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from email.utils import parsedate_to_datetime
from functools import partial
from typing import Any
from urllib.error import URLError
from urllib.parse import quote, urljoin, urlsplit
from urllib.request import (
    BaseHandler,
    OpenerDirector,
    Request,
    build_opener,
    getproxies,
)
from urllib.response import addinfourl

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordflow.functions.identifiers import host_of
from recordflow.operators.enrich import ServiceResponse, ServiceCall
from recordflow.operators.joins import skew_join
from recordflow.operators.maps import extract_typed_columns
from recordflow.plans.harvest.headers import declared_header
from recordflow.plans.harvest.pacing import (
    THROTTLE_CODES,
    HostProbe,
    Pacing,
    HostUnreachableError,
)
from recordflow.sources.filesystem import write_file
from recordflow.sources.schemas import HARVEST_RESULT_SCHEMA

PUBLIC_RESOLVER = "https://doi.org/"
PLACEHOLDER_RESOLVER = "https://doi.example/"
# A page containing this keyword (case-insensitive) is a bot check, not the work's landing page.
BOT_CHECK_KEYWORD = "captcha"
REDIRECT_CODES = (301, 302, 303, 307, 308)
# Default maximum number of concurrent HTTP requests per host.
HTTP_CONNECTIONS = 8


class FetchError(Exception):
    """Raised when a fetch produces no response. The message is stored as the result's error."""


class Fetcher(ABC):
    """Base class for mapping a request with a `doi` to a response keyed by result column name.

    A response may also include `retry_after`, the backoff in seconds requested by the host.
    """

    def requests(self, dois: DataFrame) -> DataFrame:
        """Return the DOIs with any extra columns needed to fetch them. Join lookup tables here."""
        return dois

    def host(self) -> Column:
        """Return the non-null target host of each request. Defaults to the DOI's registrant."""
        return F.substring_index("doi", "/", 1)

    def pacing(self) -> Pacing | None:
        """Return the default rate limit policy, or None if no host queue is needed.

        The harvester may override this policy.
        """
        return None

    def locator(self) -> Callable[[], HostProbe] | None:
        """Like `connector`, but for a reachability probe that sends nothing to the host."""
        return None

    @abstractmethod
    def connector(self) -> Callable[[], ServiceCall]:
        """Return a client factory, which is sent to the executors and called once per task."""


@dataclass(frozen=True)
class RecordedPages(Fetcher):
    """Replays responses from a table of recorded pages, for offline use."""

    pages: DataFrame

    def requests(self, dois: DataFrame) -> DataFrame:
        responses = self.pages.select(
            F.col("doi").alias("page"),
            F.lit(True).alias("is_recorded"),
            "failure",
            "status",
            "elapsed_ms",
            "final_url",
            *map(declared_header, ("content-type", "retry-after")),
            F.lower("html").contains(BOT_CHECK_KEYWORD).alias("is_bot_check"),
        )
        return skew_join(
            dois.withColumn("page", F.lower("doi")), responses, ["page"], "left"
        )

    def host(self) -> Column:
        return F.coalesce(
            host_of(F.col("final_url")), host_of(F.lit(PLACEHOLDER_RESOLVER))
        )

    def connector(self) -> Callable[[], ServiceCall]:
        return lambda: _replay_response


@dataclass(frozen=True)
class HttpFetcher(Fetcher):
    """Resolves each DOI to its landing page and stores the page, gzipped, in `page_store`.

    Each call makes one HTTP request. Redirects are returned to the host queue, so publishers are
    rate limited as well as the resolver. HTTP error statuses are treated as normal responses. A
    page's path depends only on its DOI, so task retries do not create duplicates. Throttled
    responses are stored under a separate path and never overwrite a page.
    """

    page_store: str
    resolver: str = PUBLIC_RESOLVER
    user_agent: str = "recordflow"
    socket_timeout: float = 20.0
    opener: Callable[[], OpenerDirector] = build_opener
    most_redirects: int = 10

    def host(self) -> Column:
        return F.lit(urlsplit(self.resolver).hostname)

    def pacing(self) -> Pacing:
        return Pacing(connections=HTTP_CONNECTIONS)

    def connector(self) -> Callable[[], ServiceCall]:
        return self._connect

    def locator(self) -> Callable[[], HostProbe] | None:
        """Probe by DNS lookup, unless a custom opener or proxy may resolve hosts differently."""
        if self.opener is not build_opener:
            return None
        return lambda: (
            (lambda _: None) if {"http", "https"} & set(getproxies()) else self._locate
        )

    def _locate(self, request: Mapping[str, Any]) -> None:
        target = urlsplit(request.get("url", self.resolver))
        try:
            socket.getaddrinfo(target.hostname, target.port, 0, socket.SOCK_STREAM)
        except socket.gaierror as error:
            raise HostUnreachableError(str(URLError(error))) from error

    def _connect(self) -> ServiceCall:
        opener = self.opener()
        opener.add_handler(_PassthroughErrorProcessor())
        return partial(self._fetch, opener)

    def _fetch(
        self, opener: OpenerDirector, request: Mapping[str, Any], timeout: float
    ) -> ServiceResponse:
        initial_url = self.resolver + quote(request["doi"])
        start_time = time.monotonic()
        url = request.get("url", initial_url)
        body = bytearray()
        with self._open(opener, url, min(timeout, self.socket_timeout)) as response:
            while chunk := response.read(2**16):
                body += chunk
                if time.monotonic() - start_time > timeout:
                    raise TimeoutError
        elapsed = request.get("elapsed", 0) + time.monotonic() - start_time
        if response.status in REDIRECT_CODES and response.headers.get("location"):
            location = quote(
                response.headers["location"], string.punctuation, "latin-1", "replace"
            )
            next_request = {
                **request,
                "url": urljoin(url, location),
                "elapsed": elapsed,
            }
            return {"code": response.status, **self._referral(next_request)}
        return {
            "s3_path": self._store(
                request["doi"], body, str(response.status) in THROTTLE_CODES
            ),
            "last_harvested": datetime.now(UTC),
            "url": initial_url,
            "code": response.status,
            "elapsed": elapsed,
            "resolved_url": url,
            "content_type": response.headers.get("content-type"),
            "is_soft_block": BOT_CHECK_KEYWORD.encode() in body.lower(),
            "retry_after": _parse_retry_after(response.headers.get("retry-after", "")),
        }

    def _open(self, opener: OpenerDirector, url: str, timeout: float) -> addinfourl:
        request = Request(url, headers={"User-Agent": self.user_agent})
        try:
            return opener.open(request, None, timeout)
        except URLError as error:
            if isinstance(error.reason, socket.gaierror):
                raise HostUnreachableError(str(error)) from error
            raise

    def _referral(self, request: dict) -> ServiceResponse:
        target = urlsplit(request["url"])
        redirect_count = request.get("redirects", 0) + 1
        if target.scheme not in ("http", "https") or not target.hostname:
            raise FetchError(f"redirected off the web, to {request['url']}")
        if redirect_count > self.most_redirects:
            raise FetchError("too many redirects")
        request_json = json.dumps(request | {"redirects": redirect_count})
        return {"next_host": target.hostname, "next_request": request_json}

    def _store(self, doi: str, body: bytearray, is_throttled: bool) -> str:
        digest = hashlib.sha256(doi.encode()).hexdigest()
        path = f"{self.page_store}/{digest[:3]}/{digest}{'.busy' if is_throttled else ''}.html.gz"
        write_file(path, gzip.compress(body))
        return path


def to_harvest_results(responses: DataFrame) -> DataFrame:
    """Convert rows of `doi`, `answer` and `error` to typed harvest results.

    Failed fetches have only `doi` and `error` set.
    """
    fields = (
        field
        for field in StructType.fromDDL(HARVEST_RESULT_SCHEMA)
        if field.name not in ("doi", "error")
    )
    return responses.select(
        "doi", *extract_typed_columns(F.col("answer"), fields), "error"
    )


class _PassthroughErrorProcessor(BaseHandler):
    """Returns responses unchanged instead of letting urllib follow redirects or raise."""

    handler_order = 0

    def http_error_default(
        self, request: Request, response: addinfourl, *_
    ) -> addinfourl:
        return response

    http_error_301 = http_error_302 = http_error_303 = http_error_default
    http_error_307 = http_error_308 = http_error_default


def _parse_retry_after(retry_after: str) -> int | None:
    """Parse a Retry-After header (seconds or an HTTP date) into seconds, or None if invalid."""
    if re.fullmatch(r"\s*[0-9]{1,18}\s*", retry_after):
        return int(retry_after)
    try:
        return max(
            math.ceil(parsedate_to_datetime(retry_after).timestamp() - time.time()), 0
        )
    except (ValueError, OverflowError):
        return None


def _replay_response(request: Mapping[str, Any], timeout: float) -> ServiceResponse:
    if not request["is_recorded"]:
        raise FetchError("not found")
    if request["failure"] is not None:
        raise FetchError(request["failure"])
    elapsed = None if request["elapsed_ms"] is None else request["elapsed_ms"] / 1000
    if elapsed is not None and elapsed > timeout:
        raise TimeoutError
    return {
        "s3_path": f"recorded:{request['page']}",
        "last_harvested": datetime.now(UTC),
        "url": PLACEHOLDER_RESOLVER + request["doi"],
        "code": request["status"],
        "elapsed": elapsed,
        "resolved_url": request["final_url"],
        "content_type": request["content_type"],
        "is_soft_block": bool(request["is_bot_check"]),
        "retry_after": request["retry_after"],
    }
