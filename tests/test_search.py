import io
from unittest.mock import MagicMock
from urllib.error import HTTPError

import pytest

from slotcast.previews.search import search_index_load
from slotcast.run import EXAMPLE_RUN as RUN
from slotcast.sinks import search
from slotcast.sinks.search import SearchCluster, SearchError
from tests.fake_cluster import FakeCluster
from tests.support import bag, report, slot, run_reference_sql

POLICY = "index-nudge-policy-v532"
DEVICES = "index-nudge-stb-info"


@pytest.fixture
def source(source_of):
    return source_of(
        slot=map(slot, range(10)),
        slot_seg=[(slot_id, 1) for slot_id in range(10)] * 2,
        stb_info=[report(f"가{i % 30}", i, "1") for i in range(50)],
    )


@pytest.fixture
def cluster(tmp_path):
    return FakeCluster(str(tmp_path), request_bytes=3000, first_pause=0)


def test_documents_are_indexed_exactly_once_despite_retries(
    spark, source, cluster, tmp_path
):
    for fault in ("busy", "drops_answer"):
        (tmp_path / fault).touch()
    policy_index = f"{POLICY}-{RUN.version}"
    device_index = f"{DEVICES}-{RUN.version}"
    result_df = search_index_load(spark, source, cluster=cluster)
    assert bag(result_df) == bag(
        [(POLICY, policy_index, 20, True), (DEVICES, device_index, 30, True)]
    )
    assert cluster.aliases() == {POLICY: [policy_index], DEVICES: [device_index]}
    slot_ids = [
        document["slot_id"] for document in cluster.documents(policy_index).values()
    ]
    assert bag(slot_ids) == dict.fromkeys(range(10), 2)
    assert all(
        doc_id == document["stb_id"]
        for doc_id, document in cluster.documents(device_index).items()
    )


@pytest.mark.parametrize(
    ("fault", "message"), [("refuses", "mapping conflict"), ("loses_one", "19 of 20")]
)
def test_aliases_are_swapped_only_after_complete_load(
    spark, source, cluster, tmp_path, fault, message
):
    search_index_load(spark, source, RUN.shifted(days=-1), cluster)
    original_aliases = cluster.aliases()
    (tmp_path / fault).touch()
    with pytest.raises(Exception, match=message):
        search_index_load(spark, source, RUN, cluster)
    assert cluster.aliases() == original_aliases

    (tmp_path / fault).unlink()
    search_index_load(spark, source, RUN, cluster)
    assert cluster.aliases() == {
        POLICY: [f"{POLICY}-{RUN.version}-1"],
        DEVICES: [f"{DEVICES}-{RUN.version}"],
    }


def test_load_without_cluster_is_a_dry_run(spark, any_source):
    metrics = {
        row["metric"]: row["row_count"]
        for row in run_reference_sql(any_source, "daily_run")
    }
    doc_counts = {
        POLICY: metrics["published"],
        DEVICES: len(run_reference_sql(any_source, "device")),
    }
    assert bag(search_index_load(spark, any_source)) == bag(
        (alias, f"{alias}-{RUN.version}", count, False)
        for alias, count in doc_counts.items()
        if count
    )


def test_requests_include_headers_and_raise_after_max_attempts(monkeypatch):
    def raise_unavailable(request, timeout):
        raise HTTPError(request.full_url, 503, "busy", {}, io.BytesIO(b"try later"))

    monkeypatch.setattr(search, "urlopen", MagicMock(side_effect=raise_unavailable))
    # The URL and API key are dummy values for this test.
    headers = {"Authorization": "ApiKey none"}
    cluster = SearchCluster("https://search.invalid/", headers, first_pause=0)
    with pytest.raises(SearchError, match="503: try later"):
        cluster.has_index("i")
    request = search.urlopen.call_args.args[0]
    assert request.full_url == "https://search.invalid/i"
    assert request.get_header("Authorization") == "ApiKey none"
    assert search.urlopen.call_count == cluster.attempts
    assert "ApiKey" not in repr(cluster)
