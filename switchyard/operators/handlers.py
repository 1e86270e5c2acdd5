"""Running task handlers over a table of requests.

Each request row names a handler; the handler is called with the request's
parameters and customer inside an executor task (``mapInPandas``), and every
row yields one run-log row with status ``Done`` or ``Error`` and the error
text.  One failing request never stops the others.  Handlers must be
idempotent, because a lost executor re-runs its task, and they cannot use
the Spark session.
"""

from __future__ import annotations

import json
import traceback
from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from switchyard.sources.tables import RUN_LOG

Handler = Callable[[dict, str | None], object]


def send_report(params: dict, customer: str | None) -> str:
    """Prepare a report reply; a report needs someone to send it to."""
    if not customer:
        raise ValueError("report request without a customer")
    return f"report for {customer}"


def run_export(params: dict, customer: str | None) -> str:
    """Prepare an export; an export needs a subject naming what to export."""
    if not params.get("subject"):
        raise ValueError("export request without a subject")
    return f"export {params['subject']}"


def acknowledge(params: dict, customer: str | None) -> str:
    """Scheduled and chat-queued tasks: record that the task ran."""
    return "ok"


DEFAULT_HANDLERS: dict[str, Handler] = {
    "send_report": send_report,
    "run_export": run_export,
    "acknowledge": acknowledge,
}


def _run_rows(batches: Iterator[pd.DataFrame], handlers: Mapping[str, Handler],
              worker: str) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        status, errors = [], []
        for handler_name, params, customer in zip(pdf["handler"], pdf["params"], pdf["customer"]):
            func = handlers.get(handler_name)
            try:
                if func is None:
                    raise KeyError(f"no handler named {handler_name!r}")
                func(json.loads(params) if params else {}, customer)
                status.append("Done")
                errors.append(None)
            except Exception:
                status.append("Error")
                errors.append(traceback.format_exc())
        yield pdf.assign(ts=pdf["requested_at"], task=pdf["name"], worker=worker, status=status,
                         system=pdf["origin"], error=errors)


def apply_handlers(requests: DataFrame, handlers: Mapping[str, Handler] | None = None,
                   worker: str = "cycle", carry: Sequence[str] = ()) -> DataFrame:
    """One run-log row per request, with the ``carry`` columns of the request behind it.

    ``requests`` needs ``origin, name, handler, customer, requested_at,
    params`` (JSON text) and ``push_it``.  Only these columns cross into
    Python, in Arrow batches.
    """
    registry = dict(DEFAULT_HANDLERS if handlers is None else handlers)
    cols = requests.select("origin", "name", "handler", "customer", "requested_at",
                           "params", F.col("push_it").cast("boolean").alias("push_it"), *carry)
    schema = StructType([*RUN_LOG, *[requests.schema[c] for c in carry]])
    return cols.mapInPandas(lambda batches: (rows[schema.names] for rows in _run_rows(batches, registry, worker)), schema)
