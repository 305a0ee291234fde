"""Transports for API calls: send HTTP requests from the executors, or replay recorded responses.

A *transport* takes a DataFrame of calls, with at least ``request_id``, ``url`` and ``attempt``, and returns
it with the columns of ``HTTP_RESULT_SCHEMA`` added. A call that times out has a null status.
"""

import sys
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierflow.schemas import RESPONSE_SCHEMA, build_schema

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Transport = Callable[[DataFrame], DataFrame]

HTTP_RESULT_SCHEMA = build_schema(
    *(RESPONSE_SCHEMA[name] for name in ("fetched_at", "latency_ms", "status", "body"))
)

_CHUNK_BYTES = 2**16
_CALLS_PER_THREAD = 8


@dataclass(frozen=True)
class HttpTransport:
    """Sends HTTP GET requests from the executors, timing out each after ``timeout`` seconds.

    Concurrency is capped at ``tasks`` times ``threads`` requests; tune these to stay within an API's limits.
    ``tasks`` defaults to the cluster's parallelism.
    """

    timeout: float = 30.0
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    tasks: int | None = None
    threads: int = 4
    opener: Callable = urlopen

    def __call__(self, calls: DataFrame) -> DataFrame:
        num_partitions = (
            self.tasks or calls.sparkSession.sparkContext.defaultParallelism
        )
        schema = StructType([*calls.schema.toNullable(), *HTTP_RESULT_SCHEMA])
        return calls.repartition(num_partitions, "request_id").mapInArrow(
            self._answer_batches, schema
        )

    def get(self, url: str) -> tuple[int | None, str | None]:
        """Return the response status and body, or ``(None, None)`` on a connection failure or timeout."""
        deadline = time.monotonic() + self.timeout
        try:
            with self._open(url) as response:
                content = bytearray()
                while chunk := response.read1(_CHUNK_BYTES):
                    content += chunk
                    if time.monotonic() > deadline:
                        return None, None
                return response.status, _decode(
                    content, response.headers.get_content_charset("utf-8")
                )
        except (OSError, HTTPException, ValueError):
            return None, None

    def _open(self, url: str):
        request = Request(url, headers={"Accept": "application/json"})
        if request.type not in ("http", "https"):
            raise ValueError(f"not an HTTP URL: {url}")
        for name, value in self.headers.items():
            # Headers may contain credentials, which must not be forwarded on a redirect to another host.
            request.add_unredirected_header(name, value)
        try:
            return self.opener(request, timeout=self.timeout)
        except HTTPError as error_response:
            return error_response

    def _answer(self, url: str) -> dict:
        start_time = time.monotonic()
        status, body = self.get(url)
        return {
            "fetched_at": datetime.now(UTC).replace(tzinfo=None),
            "latency_ms": (
                None if status is None else int(1000 * (time.monotonic() - start_time))
            ),
            "status": status,
            "body": body,
        }

    def _answer_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        # Response bodies are far larger than URLs, so process small slices to limit memory use.
        slice_size = self.threads * _CALLS_PER_THREAD
        with ThreadPoolExecutor(self.threads) as pool:
            for batch in batches:
                for offset in range(0, batch.num_rows, slice_size):
                    calls = batch.slice(offset, slice_size)
                    result_rows = list(pool.map(self._answer, calls["url"].to_pylist()))
                    results = pa.RecordBatch.from_pylist(
                        result_rows, to_arrow_schema(HTTP_RESULT_SCHEMA)
                    )
                    yield pa.record_batch(
                        calls.columns + results.columns,
                        calls.column_names + HTTP_RESULT_SCHEMA.names,
                    )


@dataclass(frozen=True)
class RecordedTransport:
    """Looks up each call in a table of recorded ``responses``, to replay a run without a server."""

    responses: DataFrame

    def __call__(self, calls: DataFrame) -> DataFrame:
        join_keys = ["request_id", "attempt"]
        first_response = (
            F.min_by(name, "response_id").alias(name)
            for name in HTTP_RESULT_SCHEMA.names
        )
        return calls.join(
            self.responses.groupBy(*join_keys).agg(*first_response), join_keys, "left"
        )


def _decode(content: bytes, charset: str) -> str:
    try:
        text = content.decode(charset, errors="replace")
    except LookupError:
        text = content.decode("utf-8", errors="replace")
    return text.removeprefix("\N{BYTE ORDER MARK}")
