"""The paged API source, driven by pages served from local files."""

from __future__ import annotations

import json

import pytest

from paddock.sources.paged_api import read_pages


def _serve(folder, total, page_size, missing=()):
    # Made-up API pages written as files; offset k lives in page-k.json.
    for offset in range(0, max(total, 1), page_size):
        if offset in missing:
            continue
        body = {"MRData": {"series": "t1", "total": str(total), "limit": str(page_size),
                           "offset": str(offset), "RaceTable": {"Races": []}}}
        (folder / f"page-{offset}.json").write_text(json.dumps(body))
    return f"file://{folder}/page-{{offset}}.json"


@pytest.mark.parametrize("total,pages", [(0, 0), (999, 1), (1000, 1), (1001, 2), (4500, 5)])
def test_plans_one_request_per_offset_below_total(spark, tmp_path, total, pages):
    url = _serve(tmp_path, total, 1000)
    got = read_pages(spark, url, page_size=1000, partitions=3, pause_s=0).collect()
    assert sorted(r.request_offset for r in got) == list(range(0, total, 1000))
    assert len(got) == pages
    assert all(r.http_status == 200 and json.loads(r.body)["MRData"]["total"] == str(total) for r in got)


def test_fetches_only_listed_offsets(spark, tmp_path):
    url = _serve(tmp_path, 3000, 1000)
    got = read_pages(spark, url, offsets=[1000, 2000], pause_s=0).collect()
    assert sorted(r.request_offset for r in got) == [1000, 2000]
