"""Sending requests from inside a task."""

import json
import sys
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle

# Tasks carry this module's code with them, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A transport takes a request's columns and gives the status and body. An OSError means no answer came.
Transport = Callable[[dict], tuple[int, str]]

OUTCOME_COLUMNS = "fetched_us bigint, http_status int, body string"
_OUTCOME_ARROW_TYPE = pa.struct(
    {"fetched_us": pa.int64(), "http_status": pa.int32(), "body": pa.string()}
)

# Bodies can be megabytes each, so answers go back in much smaller batches than requests come in.
_RESPONSES_PER_BATCH = 256


@dataclass(frozen=True)
class HttpTransport:
    """GET requests to one URL template per endpoint, with the request's columns as ``{placeholders}``."""

    urls: dict[str, str]
    timeout_seconds: float = 30.0

    def __call__(self, request: dict) -> tuple[int, str]:
        values = {name: quote(str(value), safe="") for name, value in request.items()}
        try:
            answer = urlopen(
                self.urls[request["endpoint"]].format(**values),
                timeout=self.timeout_seconds,
            )
        except HTTPError as error:
            answer = error
        with answer:
            return answer.status or 200, answer.read().decode(errors="replace")


def send_all(
    batches: Iterator[pa.RecordBatch],
    transport: Transport,
    pause_seconds: float,
    kept_columns: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Send requests one by one, pausing after each, and yield their kept columns with their outcomes.

    Once an answer names its request's ``owner_name``, that sensor's following requests are left out.
    """
    settled = None
    for batch in batches:
        for offset in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
            requests = batch.slice(offset, _RESPONSES_PER_BATCH)
            is_sent = []
            outcomes = []
            for request in requests.to_pylist():
                is_sent.append(request["sensor_id"] != settled)
                if not is_sent[-1]:
                    continue
                try:
                    status, body = transport(request)
                except (OSError, HTTPException):
                    status, body = None, None
                outcomes.append((time.time_ns() // 1000, status, body))
                if (
                    "owner_name" in request
                    and status == 200
                    and _parse_username(body) == request["owner_name"]
                ):
                    settled = request["sensor_id"]
                time.sleep(pause_seconds)
            columns = [
                *requests.filter(is_sent).select(kept_columns).columns,
                *pa.array(outcomes, _OUTCOME_ARROW_TYPE).flatten(),
            ]
            yield pa.record_batch(
                columns, names=[*kept_columns, *_OUTCOME_ARROW_TYPE.names]
            )


def _parse_username(body: str) -> object:
    try:
        return json.loads(body)["username"]
    except (ValueError, KeyError, TypeError, RecursionError):
        return None
