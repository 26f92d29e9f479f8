"""Tests for deriving records from synthetic WARC responses and round-tripping archive files."""

import base64
import email
import gzip
import hashlib
import json
import random
import zlib
from html.parser import HTMLParser

import pytest
from pyspark.errors import PythonException

from starloom.llm.__main__ import main
from starloom.llm.warc import (
    build_derivatives,
    derive_records,
    read_archives,
    write_derivatives,
)
from starloom.llm.warc_format import parse_record
from tests.compare import collect_sorted_rows

PAGE = """<html lang=fr><head><title>Caf&eacute;</title><meta name="robots" content="all"></head>
<body><script>no()</script><p>Un <a href="/x?a=1&amp;b=2">lien  ici</a><p>WARC/1.0 é</body>"""
TEXT = "Café\nUn lien ici\nWARC/1.0 é"


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def response(body=PAGE.encode(), http="Content-Type: text/html", **overrides):
    block = f"HTTP/1.1 200 OK\r\n{http}\r\n\r\n".encode() + body
    fields = {
        "Type": "response",
        "Record-ID": "<urn:test:1>",
        "Date": "2025-01-02T03:04:05Z",
        "Target-URI": "http://site.example/a",
        "Block-Digest": sha1(block),
        "Payload-Digest": f"sha256:{hashlib.sha256(body).hexdigest()}",
    } | {name.replace("_", "-"): value for name, value in overrides.items()}
    header = "".join(
        f"WARC-{name}: {value}\r\n" for name, value in fields.items() if value
    )
    return (
        f"WARC/1.0\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def test_derivatives_are_linked_and_preserve_headers_and_digests():
    source = response(
        http="Content-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b,\r\n c"
    )
    rows = build_derivatives(source)
    metadata, conversion = (parse_record(row["record"]) for row in rows)
    for row, record in zip(rows, (metadata, conversion), strict=True):
        assert record.get("WARC-Refers-To") == row["refers_to"] == "<urn:test:1>"
        assert record.get("WARC-Date") == "2025-01-02T03:04:05Z"
        assert record.get("WARC-Target-URI") == "http://site.example/a"
        assert (
            record.get("WARC-Block-Digest") == row["block_digest"] == sha1(record.body)
        )
        assert row["source_intact"] is True
    assert metadata.get("WARC-Concurrent-To") == conversion.get("WARC-Record-ID")
    assert metadata.get("WARC-Record-ID") != conversion.get("WARC-Record-ID")
    assert conversion.body.decode() == TEXT

    document = json.loads(metadata.body)
    assert document["warc"]["headers"] == [
        list(field) for field in parse_record(source).fields
    ]
    assert document["http"]["headers"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b, c"],
    ]
    assert document["http"]["payload_digest"] == parse_record(source).get(
        "warc-payload-digest"
    )
    assert document["html"] == {
        "title": "Café",
        "lang": "fr",
        "metas": [{"name": "robots", "content": "all"}],
        "links": [{"tag": "a", "url": "/x?a=1&b=2", "text": "lien ici"}],
    }


def test_decodes_transfer_encoding_content_encoding_and_charset():
    compressed = gzip.compress(PAGE.encode("latin-1"))
    body = b"".join(
        b"%x\r\n%s\r\n" % (len(chunk), chunk)
        for chunk in (compressed[:9], compressed[9:], b"")
    )
    http_headers = (
        "Content-Type: text/html; charset=ISO-8859-1\r\nContent-Encoding: gzip"
    )
    _, conversion = build_derivatives(
        response(body, f"{http_headers}\r\nTransfer-Encoding: chunked")
    )
    assert parse_record(conversion["record"]).body.decode() == TEXT


def test_handles_malformed_and_edge_case_records(table):
    # The corruption in these records is intentional.
    cases = {
        None: [(None, None, "not a WARC record")],
        response()[:-20]: [(None, None, "the record is cut off")],
        response(Type="request"): [],
        response(b"\x89PNG", "Content-Type: image/png"): [("metadata", True, None)],
        response(http="Content-Type: text/html\r\nContent-Encoding: gzip"): [
            ("metadata", True, "cannot undo the coding gzip")
        ],
    }
    for source, intact in {
        response().replace(b"lien", b"LIEN"): False,
        response(b""): True,
        response(b"<p>long" * 400_000): True,
        response(
            Record_ID=None, Target_URI=None, Block_Digest=None, Payload_Digest=None
        ): None,
    }.items():
        cases[source] = [("metadata", intact, None), ("conversion", intact, None)]
    sources = [*cases, response(b"")]
    records_df = table(
        "record binary, problem int", [(source, 0) for source in sources]
    )
    derived = derive_records(records_df.coalesce(1)).collect()
    actual = [(row.warc_type, row.source_intact, row.problem) for row in derived]
    assert actual == [row for source in sources for row in cases[source]]
    assert max(len(row.record or b"") for row in derived) > 2_000_000
    assert all(row.refers_to for row in derived if row.warc_type)
    assert derive_records(records_df.limit(0)).count() == 0


def test_round_trip_through_archive_files(spark, tmp_path):
    sources = [response(Record_ID=f"<urn:test:{n}>") for n in range(3)]
    sources.append(
        response(b"a\r\n\r\nWARC/1.0\r\n\r\n\xff", "Content-Type: text/plain")
    )
    random_bytes = bytes(random.Random(0).choices(b"\r\n\r\n\0\xffW", k=300_000))
    sources += [
        response(random_bytes + suffix, "Content-Type: image/png")
        for suffix in (b"\r", b"\r\n")
    ]
    crawl_dir = tmp_path / "crawl"
    output_dir = str(tmp_path / "derived")
    crawl_dir.mkdir()
    (crawl_dir / "a.warc").write_bytes(b"".join(sources[:2]))
    (crawl_dir / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, sources[2:])))
    records_df = read_archives(spark, str(crawl_dir))
    assert collect_sorted_rows(records_df, "record") == sorted(
        (source,) for source in sources
    )

    main(["warc_derivatives", "--input", str(crawl_dir), "--output", output_dir])
    derived = collect_sorted_rows(derive_records(records_df), "record")
    assert collect_sorted_rows(read_archives(spark, output_dir), "record") == derived


def test_corrupt_archive_error_includes_filename(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(response()[:-30])
    with pytest.raises(PythonException, match="cut.warc is damaged"):
        read_archives(spark, str(tmp_path)).collect()


def gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(data)
        assert decompressor.eof
        data = decompressor.unused_data


def test_writes_each_record_as_separate_gzip_member(spark, table, tmp_path):
    large_response = response(b"word " * 3_500_000, "Content-Type: text/plain")
    sources = [response(), large_response, None, response(b"")]
    derived_df = derive_records(
        table("record binary", [(data,) for data in sources]).coalesce(1)
    )
    write_derivatives(derived_df, str(tmp_path / "derived"))
    expected = sorted(
        row["record"] for data in sources if data for row in build_derivatives(data)
    )
    archives = [path.read_bytes() for path in tmp_path.glob("derived/*/part-*.warc.gz")]
    assert sorted(filter(None, gzip_members(b"".join(archives)))) == expected
    reloaded = read_archives(spark, str(tmp_path / "derived")).collect()
    assert sorted(bytes(row.record) for row in reloaded) == expected


def test_empty_input_writes_no_archives(table, tmp_path):
    write_derivatives(
        derive_records(table("record binary", [])), str(tmp_path / "derived")
    )
    assert not list(tmp_path.rglob("part-*"))


def test_meta_charset_is_detected_anywhere_in_head_and_ignored_elsewhere():
    head = f'<head><!-- <meta charset="koi8-r"> --><style>{"p{}" * 2000}</style>'
    charset_in_head = f'{head}<meta charset="latin-1"></head><body>é'.encode("latin-1")
    charset_in_body = f'{head}</head><body>é<meta charset="latin-1">'.encode()
    for page in (charset_in_head, charset_in_body):
        assert (
            parse_record(build_derivatives(response(page))[1]["record"]).body.decode()
            == "é"
        )


def test_decompressed_size_limit_is_reported_and_configurable(table):
    http_headers = "Content-Type: text/plain\r\nContent-Encoding: gzip"
    records_df = table(
        "record binary", [(response(gzip.compress(b"x" * 5000), http_headers),)]
    )
    over_limit_rows = collect_sorted_rows(
        derive_records(records_df, 4999), "warc_type", "problem"
    )
    assert over_limit_rows == [("metadata", "the body unpacks to more than 4999 bytes")]
    for limit in (5000, None):
        (conversion,) = (
            derive_records(records_df, limit)
            .where("warc_type = 'conversion'")
            .collect()
        )
        assert parse_record(bytes(conversion.record)).body == b"x" * 5000


class ReferenceHtmlParser(HTMLParser):
    """Extract text lines and links from a sample page using the standard library parser."""

    def __init__(self, page):
        super().__init__()
        self.lines, self.links = [""], []
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attributes=()):
        self.links += [value for name, value in attributes if name == "href"]
        self.lines += [""] * (tag not in ("a", "b"))

    handle_endtag = handle_starttag

    def handle_data(self, data):
        self.lines[-1] += "" if self.cdata_elem in ("script", "style") else data


def test_derivatives_match_stdlib_parsers_on_sample_pages(table, stored):
    pages = {f"<urn:test:{n}>": page for n, page in stored("pages", "page_id", "html")}
    sources = [
        (response(page.encode(), Record_ID=record_id),)
        for record_id, page in pages.items()
    ]
    records = collect_sorted_rows(
        derive_records(table("record binary", sources)), "record"
    )
    assert len(records) == 2 * len(pages)
    for (record,) in records:
        header, _, block = (
            bytes(record).removesuffix(b"\r\n\r\n").partition(b"\r\n\r\n")
        )
        fields = email.message_from_bytes(header.removeprefix(b"WARC/1.1\r\n"))
        assert int(fields["Content-Length"]) == len(block)
        assert fields["WARC-Block-Digest"] == sha1(block)
        reference = ReferenceHtmlParser(pages[fields["WARC-Refers-To"]])
        if fields["WARC-Type"] == "metadata":
            assert [
                link["url"] for link in json.loads(block)["html"]["links"]
            ] == reference.links
        else:
            lines = (" ".join(line.split()) for line in reference.lines)
            assert block.decode() == "\n".join(filter(None, lines))
