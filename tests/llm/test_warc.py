"""WARC archives conform to the format and round-trip every page."""

import base64
import datetime as dt
import hashlib
import io
import struct

import pytest
import zstandard
from pyspark.sql.functions import col

from geomarts.llm import plans, warc, warc_format
from tests.llm.corpus import make_documents, generate_text, read_export_rows
from tests.support import assert_rows

PAGE_SCHEMA = "page_id long, url string, html string"
NOON = dt.datetime(2024, 5, 1, 14, tzinfo=dt.timezone(dt.timedelta(hours=2)))


def test_round_trip_plan_preserves_every_page(spark, sample):
    pages = sorted(read_export_rows(sample, "pages", "page_id", "html"))
    max_id_by_html = {html: page_id for page_id, html in pages}
    expected = [
        (
            page_id,
            len(html.encode()),
            base64.b32encode(hashlib.sha1(html.encode()).digest()).decode(),
            *(
                ("response", None)
                if max_id_by_html[html] == page_id
                else ("revisit", max_id_by_html[html])
            ),
        )
        for page_id, html in pages
    ]
    assert_rows(plans.warc_round_trip(spark, sample), expected)


def test_edge_case_pages_and_duplicate_payloads_round_trip(
    spark, tmp_path, shuffled_joins
):
    # A synthetic payload and URL that attempt WARC header injection.
    injection_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\né"
    long_text = generate_text(1, 200_000)
    rows = [(n, f"http://example.com/{n}", "<p>same</p>") for n in range(10, 60)]
    rows += [
        (1, None, None),
        (2, "", ""),
        (3, "http://x/é\r\nWARC-Type: no", injection_payload),
    ]
    rows += [(4, "u", long_text), (4, "u", long_text), (None, "u", "<p>same</p>")]
    output_dir = str(tmp_path / "two words")
    assert (
        warc.write_warc(
            make_documents(rows, PAGE_SCHEMA), output_dir, NOON, file_bytes=2000
        ).count()
        == 55
    )

    records_df = warc.resolve_revisits(
        warc.read_warc(spark, output_dir), col("payload")
    )
    assert_rows(
        records_df.select("page_id", "url", col("payload").cast("string"), "refers_to"),
        [
            *((*row, 59 if row[0] < 59 else None) for row in rows[:50]),
            (1, "about:blank", "", 2),
            (2, "about:blank", "", None),
            (3, "http://x/%C3%A9%0D%0AWARC-Type:%20no", injection_payload, None),
            (4, "u", long_text, None),
            (None, "u", "<p>same</p>", 59),
        ],
    )


def test_small_payloads_are_never_revisits(spark, tmp_path):
    rows = [(1, "u", "é"), (2, "u", "é"), (3, "u", "e"), (4, "u", "e")]
    warc.write_warc(
        make_documents(rows, PAGE_SCHEMA), str(tmp_path), NOON, min_revisit_bytes=2
    )
    revisits_df = warc.read_warc(spark, str(tmp_path)).filter("record_type = 'revisit'")
    assert_rows(revisits_df.select("page_id"), [(1,)])


def test_file_starts_with_zstd_dictionary_required_by_records(spark, sample, tmp_path):
    pages_df = spark.read.parquet(f"{sample}/pages.parquet")
    index = warc.write_warc(pages_df, str(tmp_path), NOON).collect()
    (warc_path,) = tmp_path.glob("*.warc.zst")
    content = warc_path.read_bytes()
    magic, size = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D and min(row.offset for row in index) == 8 + size
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )

    frames = [content[row.offset : row.offset + row.length] for row in index]
    records = [
        zstandard.ZstdDecompressor(dictionary).decompress(frame) for frame in frames
    ]
    assert all(
        b"\r\nWARC-Date: 2024-05-01T12:00:00Z\r\n" in record for record in records
    )
    assert sum(map(len, frames)) < 0.85 * sum(
        len(zstandard.compress(r)) for r in records
    )
    with pytest.raises(zstandard.ZstdError):
        zstandard.decompress(frames[0])

    html_by_id = dict(read_export_rows(sample, "pages", "page_id", "html"))
    record = warc.read_record(warc_path.as_uri(), index[7].offset)
    assert record["payload"].decode() == html_by_id[index[7].page_id]
    with pytest.raises(ValueError, match="ends inside"):
        list(warc_format.read_file(io.BytesIO(content[:-5])))


def test_empty_input(spark, tmp_path):
    assert (
        warc.write_warc(make_documents([], PAGE_SCHEMA), str(tmp_path), NOON).count()
        == 0
    )
    records_df = warc.read_warc(spark, str(tmp_path))
    assert warc.resolve_revisits(records_df, col("payload")).count() == 0
