import gzip
import io

import pytest
from pyspark.sql import functions as F

from duecast.llm.queries import warc_round_trip
from duecast.llm.warc import read_page_inventory, read_warc, write_pages
from duecast.llm.warc_format import encode_record, read_records
from duecast.runtime import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpora import PAGES_SCHEMA, read_column_by_key, with_conflicting_columns
from tests.support import collect_sorted_tuples

# Synthetic archive that mimics the output of a third-party crawler.
CHUNKED_RESPONSE = b"HTTP/1.1 404 Gone\r\ntransfer-encoding: chunked\r\n\r\n2\r\nab\r\n1;x=y\r\nc\r\n0\r\n\r\n"
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://a.example/\r\nWARC-IP-Address: 192.0.2.1\r\n"
    b"Content-Type: application/http;\r\n msgtype=response\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: ftp://b.example/\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
) % (len(CHUNKED_RESPONSE), CHUNKED_RESPONSE)


def test_query_round_trips_pages(spark, small_dir):
    expected = brute_force.page_inventory(
        read_column_by_key(small_dir, "pages", "page_id", "html")
    )
    assert (
        collect_sorted_tuples(warc_round_trip(spark, small_dir).drop("url")) == expected
    )


def test_round_trips_edge_case_pages(spark, tmp_path, no_broadcasts):
    # The third page and its URL deliberately mimic WARC record syntax.
    html_by_id = {
        1: None,
        2: "",
        3: "\r\n\r\nWARC/1.1\r\n\r\né\0",
        4: "x" * 5_000_000,
        5: "same",
        6: "same",
        7: "same",
    }
    rows = [
        (page_id, None if page_id % 2 == 0 else "http://a/\r\nWARC-Type: no", html)
        for page_id, html in html_by_id.items()
    ]
    pages_df = with_conflicting_columns(
        create_local_dataframe(
            spark, [*rows, rows[-1], (None, None, "same")], PAGES_SCHEMA
        ),
        "payload",
    )
    write_pages(pages_df.coalesce(2), str(tmp_path), maxFileBytes=600)
    (tmp_path / "lost.warc.gz.open").write_bytes(b"half a draft")
    expected = brute_force.page_inventory(html_by_id)
    assert collect_sorted_tuples(
        read_page_inventory(spark, str(tmp_path)).drop("url")
    ) == [
        (None, *expected[-2][1:]),
        *expected,
        expected[-1],
    ]
    archives = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    ]
    assert len(archives) > 2 and b"".join(archives).count(b"same") == 2


def test_query_writes_duplicate_payloads_as_revisit_records(spark, tmp_path):
    html_by_id = {page_id: f"<p>{page_id % 4}" for page_id in range(10)}
    create_local_dataframe(
        spark,
        [(page_id, None, html) for page_id, html in html_by_id.items()],
        PAGES_SCHEMA,
    ).write.parquet(str(tmp_path / "pages.parquet"))
    assert collect_sorted_tuples(
        warc_round_trip(spark, str(tmp_path)).drop("url")
    ) == brute_force.page_inventory(html_by_id)


def test_header_predicates_are_pushed_down_to_reader(spark, tmp_path):
    (tmp_path / "foreign.warc").write_bytes(THIRD_PARTY_WARC)

    def read_filtered(*predicates: tuple):
        return read_warc(
            spark, str(tmp_path), fields=["WARC-IP-Address"], where=predicates
        )

    ip_filtered_df = read_filtered(
        ("record_type", "in", ["response", "resource"]),
        ("ip_address", "startswith", "192."),
    )
    uri_filtered_df = read_filtered(("target_uri", "!=", "http://a.example/")).union(
        read_filtered(("target_uri", "=", None))
    )
    assert collect_sorted_tuples(
        ip_filtered_df.union(uri_filtered_df), "record_type", "http_status", "payload"
    ) == [
        ("resource", None, b""),
        ("response", 404, b"abc"),
        ("warcinfo", None, b"hi"),
    ]


def test_same_dataframe_supports_different_filters_in_one_query(spark, tmp_path):
    (tmp_path / "foreign.warc").write_bytes(THIRD_PARTY_WARC)
    records_df = read_warc(spark, str(tmp_path))
    response_df, resource_df = (
        records_df.filter(F.col("record_type") == record_type)
        for record_type in ("response", "resource")
    )
    assert collect_sorted_tuples(response_df.union(resource_df), "record_type") == [
        ("resource",),
        ("response",),
    ]
    joined_df = response_df.join(
        resource_df.selectExpr("file", "target_uri AS other"), "file"
    )
    assert collect_sorted_tuples(joined_df, "target_uri", "other") == [
        ("http://a.example/", "ftp://b.example/")
    ]


def test_skips_blocks_of_filtered_out_records():
    class ReadTrackingStream(io.BytesIO):
        def read(self, size):
            read_sizes.append(size)
            return super().read(size)

    read_sizes = []
    records = list(
        read_records(
            ReadTrackingStream(THIRD_PARTY_WARC),
            lambda fields: fields["warc-type"] == "warcinfo",
            True,
        )
    )
    assert [block for _, block in records] == [b"hi"] and read_sizes == [2]


@pytest.mark.parametrize("with_blocks", [True, False])
@pytest.mark.parametrize(
    "damaged", [b"junk\n", b"WARC/1.1\r\n\r\n", encode_record({}, b"cut short", 0)[:-6]]
)
def test_rejects_corrupt_records(damaged, with_blocks):
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(THIRD_PARTY_WARC + damaged), bool, with_blocks))


def test_handles_empty_input(spark, tmp_path):
    write_pages(create_local_dataframe(spark, [], PAGES_SCHEMA), str(tmp_path / "none"))
    assert read_page_inventory(spark, str(tmp_path / "none")).collect() == []
