"""Sending outbox requests to the external workflow system from the executors.

This is the only place where Python runs per row: each request is one
network call. Requests are spread over ``partitions`` tasks (which also
caps the concurrency the remote system sees); every task builds one
transport from the caller's factory and isolates failures per request, so
one error never stops the rest. The attempts must be written out at once
(see ``TableStore.run_step``) so that no later step recomputes, and so
re-sends, a delivery. A task that Spark retries may repeat its own calls;
each call therefore carries an idempotency key (run id + row key) that the
transport passes on to the remote system.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Transport(Protocol):
    def send(self, request: str, url: str | None, idempotency_key: str) -> tuple[int | None, str | None]:
        """Deliver one request; return (http status, response body) or raise on a transport error."""
        ...


ATTEMPT_FIELDS = [
    T.StructField("response", T.StringType(), True),
    T.StructField("http_status", T.IntegerType(), True),
    T.StructField("error", T.StringType(), True),
]


def deliver_outbox(
    outbox: DataFrame,
    transport_factory: Callable[[], Transport],
    key: str,
    run_id: str,
    request: str = "request",
    url: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """One attempt row per outbox row: the outbox columns plus response, http_status and error."""
    n = partitions or outbox.sparkSession.sparkContext.defaultParallelism
    keep = outbox.columns
    out_schema = T.StructType(list(outbox.schema.fields) + ATTEMPT_FIELDS)

    def send_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for pdf in batches:
            responses, statuses, errors = [], [], []
            urls = pdf[url] if url else [None] * len(pdf)
            for k, body, target in zip(pdf[key], pdf[request], urls):
                try:
                    status, text = transport.send(body, target, f"{run_id}:{k}")
                    responses.append(text)
                    statuses.append(status)
                    errors.append(None)
                except Exception as exc:  # a failed call is recorded, never fatal
                    responses.append(None)
                    statuses.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            out = pdf[keep].copy()
            out["response"] = responses
            out["http_status"] = pd.array(statuses, dtype="Int32")
            out["error"] = errors
            yield out

    return outbox.repartition(n, F.col(key)).mapInPandas(send_all, out_schema)
