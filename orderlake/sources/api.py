"""The order API as a Spark data source.

``GET /orders?date=`` returns one day's orders; ``GET /sellers`` and
``GET /products`` return the catalogues. The source plans one input
partition per requested date, so the fetches of a date range run in
parallel on the executors and no response passes through the driver. Each
order comes out as ``(dt, seq, payload)``: the requested date, its position in
the response and the order object as JSON text, ready to land as bronze
envelopes. A failing request fails the read; there is no paging.

Options: ``url_template`` (``{date}`` is replaced; default
``{base_url}/orders?date={date}``), ``base_url``, ``start`` and ``end`` (ISO
dates, inclusive) or ``dates`` (comma separated), ``endpoint`` (``orders``,
``sellers`` or ``products``), ``token`` (sent as a bearer token) and
``timeout`` in seconds (default 30).
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.request

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FORMAT = "orderlake_api"
DEFAULT_TIMEOUT = 30.0


class RequestPartition(InputPartition):
    def __init__(self, date: str | None, url: str):
        self.date = date
        self.url = url


def _dates(options: dict) -> list[str]:
    if options.get("dates"):
        return [d.strip() for d in options["dates"].split(",") if d.strip()]
    start = dt.date.fromisoformat(options["start"])
    end = dt.date.fromisoformat(options.get("end", options["start"]))
    return [(start + dt.timedelta(days=i)).isoformat() for i in range((end - start).days + 1)]


def fetch_json(url: str, token: str | None, timeout: float):
    """GET ``url`` with an optional bearer token; HTTP and transport errors propagate."""
    request = urllib.request.Request(url)
    if token:
        request.add_header("Authorization", f"Bearer {token}")
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return json.loads(response.read().decode("utf-8"))


def response_items(data) -> list:
    """The list of objects in a response: a bare array, or an object holding ``orders``."""
    if isinstance(data, dict) and "orders" in data:
        data = data["orders"]
    if not isinstance(data, list):
        raise ValueError("API response is not a list of objects")
    return data


class ApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)

    def partitions(self):
        opts = self.options
        endpoint = opts.get("endpoint", "orders")
        base = opts.get("base_url", "").rstrip("/")
        if endpoint != "orders":
            template = opts.get("url_template", f"{base}/{endpoint}")
            return [RequestPartition(None, template)]
        template = opts.get("url_template", f"{base}/orders?date={{date}}")
        return [RequestPartition(d, template.replace("{date}", d)) for d in _dates(opts)]

    def read(self, partition: RequestPartition):
        timeout = float(self.options.get("timeout", DEFAULT_TIMEOUT))
        items = response_items(fetch_json(partition.url, self.options.get("token"), timeout))
        day = dt.date.fromisoformat(partition.date) if partition.date else None
        for seq, item in enumerate(items):
            yield (day, seq, json.dumps(item, ensure_ascii=False))


class OrderApiSource(DataSource):
    """``spark.read.format("orderlake_api")``: orders per date, or a catalogue."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return "dt date, seq bigint, payload string"

    def reader(self, schema) -> ApiReader:
        return ApiReader(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(OrderApiSource)
