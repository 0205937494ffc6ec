"""An offset-paged JSON results API as a Spark data source.

The source reports the number of results (``MRData.total``) on every page.
Planning asks for the first page once on the Spark driver to learn the total,
plans the offsets 0, page_size, ... below it (a total of 0 plans nothing),
and splits them among at most ``partitions`` input partitions, so executors
fetch in parallel. Each partition waits ``pause_s * partitions`` seconds
after every request, which keeps the overall request rate at one per
``pause_s`` seconds however the work is split. A response is returned as
landed (status and body text), never interpreted here; decoding and
validation happen in ``paddock.sources.api_pages``.

``offsets`` (a comma-separated list) fetches exactly those offsets instead,
which is how an interrupted extract is resumed from ``pages_to_refetch``.

The data source classes are defined inside :func:`register`, so Spark ships
them to the Python workers by value and the workers need not import this
package.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FORMAT = "paged_results_api"
SCHEMA = "request_url string, request_offset bigint, page_limit int, fetched_at timestamp_ntz, http_status int, content_type string, body string"


def fetcher():
    """The function that requests one page; made here so that it travels by value."""

    def fetch(url: str, timeout_s: float):
        import datetime as dt
        import urllib.error
        import urllib.request

        try:
            with urllib.request.urlopen(url, timeout=timeout_s) as resp:
                status = getattr(resp, "status", None) or 200
                ctype = resp.headers.get("Content-Type") or "application/json"
                body = resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            status = err.code
            ctype = err.headers.get("Content-Type") if err.headers else None
            body = err.read().decode("utf-8", errors="replace")
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), status, ctype, body

    return fetch


def register(spark: SparkSession) -> str:
    """Register the paged API source with the session; returns its format name."""
    from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

    fetch = fetcher()

    class Offsets(InputPartition):
        def __init__(self, offsets):
            super().__init__(offsets)
            self.offsets = offsets

    class PagedReader(DataSourceReader):
        def __init__(self, options):
            self.template = options["url"]
            self.page_size = int(options.get("page_size", "1000"))
            self.parts = max(1, int(options.get("partitions", "8")))
            self.pause_s = float(options.get("pause_s", "1"))
            self.timeout_s = float(options.get("timeout_s", "30"))
            self.offsets = options.get("offsets")

        def _url(self, offset: int) -> str:
            return self.template.format(offset=offset, limit=self.page_size)

        def _planned(self) -> list[int]:
            if self.offsets is not None:
                return [int(x) for x in self.offsets.split(",") if x.strip()]
            import json

            _, status, _, body = fetch(self._url(0), self.timeout_s)
            if status != 200:
                raise RuntimeError(f"first page answered {status}; cannot plan the extract")
            total = int(json.loads(body)["MRData"]["total"])
            return list(range(0, total, self.page_size))

        def partitions(self):
            offsets = self._planned()
            n = min(self.parts, len(offsets))
            return [Offsets(offsets[i::n]) for i in range(n)]

        def read(self, partition):
            import time

            if partition is None:  # nothing was planned
                return
            wait = self.pause_s * self.parts
            for offset in partition.offsets:
                url = self._url(offset)
                fetched_at, status, ctype, body = fetch(url, self.timeout_s)
                yield (url, offset, self.page_size, fetched_at, status, ctype, body)
                if wait > 0:
                    time.sleep(wait)

    class PagedResultsApi(DataSource):
        @classmethod
        def name(cls):
            return FORMAT

        def schema(self):
            return SCHEMA

        def reader(self, schema):
            return PagedReader(self.options)

    spark.dataSource.register(PagedResultsApi)
    return FORMAT


def read_pages(
    spark: SparkSession,
    url_template: str,
    page_size: int = 1000,
    partitions: int = 8,
    pause_s: float = 1.0,
    offsets: list[int] | None = None,
) -> DataFrame:
    """Fetch the pages of the API at ``url_template`` (with ``{offset}`` and
    ``{limit}`` placeholders) as landed responses."""
    reader = (
        spark.read.format(register(spark))
        .option("url", url_template)
        .option("page_size", str(page_size))
        .option("partitions", str(partitions))
        .option("pause_s", str(pause_s))
    )
    if offsets is not None:
        reader = reader.option("offsets", ",".join(str(o) for o in offsets))
    return reader.load()


def fetch_pages(
    requests: DataFrame,
    url_template: str,
    page_size: int = 1000,
    partitions: int = 8,
    pause_s: float = 1.0,
    timeout_s: float = 30.0,
) -> DataFrame:
    """Request one page for each row of ``requests`` (series, request_offset).

    ``url_template`` has ``{series}``, ``{offset}`` and ``{limit}`` placeholders. Returns
    the responses as landed, with their series. The requests are split among
    ``partitions`` tasks, which together make one request per ``pause_s`` seconds.
    """
    fetch, wait = fetcher(), pause_s * partitions

    def run(batches):
        import time

        import pandas as pd

        for batch in batches:
            rows = []
            for series, offset in zip(batch["series"], batch["request_offset"]):
                url = url_template.format(series=series, offset=offset, limit=page_size)
                fetched_at, status, kind, body = fetch(url, timeout_s)
                rows.append((series, url, offset, page_size, fetched_at, status, kind, body))
                time.sleep(wait)
            yield pd.DataFrame(rows, columns=names)

    schema = f"series string, {SCHEMA}"
    names = [column.split()[0] for column in schema.split(", ")]
    return requests.select("series", "request_offset").repartition(partitions).mapInPandas(run, schema)
