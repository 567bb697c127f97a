"""Live metadata lookups: one HTTP GET per batch line, run inside Spark tasks.

The batch is spread over ``partitions`` tasks, which caps the number of
requests in flight.  A request error fails only its own line (no status, no
body), so one slow or broken answer never fails the run.  The API key is sent
as a query parameter but never written to a column or an error message.
"""

from __future__ import annotations

import json
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# A fetcher maps (title, year) to (http_status, body); either may be None.
Fetcher = Callable[[str, int], tuple]


def http_fetcher(endpoint: str, api_key: str, timeout: float = 5.0, plot: str = "short") -> Fetcher:
    """A fetcher for a provider that takes ``t``, ``y``, ``plot``, ``r`` and ``apikey`` parameters."""

    def fetch(title: str, year: int) -> tuple:
        query = urllib.parse.urlencode({"t": title, "y": year, "plot": plot, "r": "json", "apikey": api_key})
        try:
            with urllib.request.urlopen(f"{endpoint}?{query}", timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, None
        except (OSError, ValueError):
            return None, None

    return fetch


def fetch_answers(requests: DataFrame, fetcher: Fetcher, partitions: int = 8) -> DataFrame:
    """Add ``http_status`` and ``body`` to every request row by calling ``fetcher``."""
    out_schema = T.StructType(
        requests.schema.fields
        + [T.StructField("http_status", T.IntegerType()), T.StructField("body", T.StringType())]
    )

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            statuses, bodies = [], []
            for title, year in zip(pdf["lookup_title"], pdf["lookup_year"]):
                try:
                    status, body = fetcher(title, int(year))
                except Exception:
                    status, body = None, None
                statuses.append(status)
                bodies.append(body if body is None or isinstance(body, str) else json.dumps(body))
            pdf["http_status"] = pd.array(statuses, dtype="Int32")
            pdf["body"] = bodies
            yield pdf

    return requests.repartition(partitions).mapInPandas(call, out_schema)
