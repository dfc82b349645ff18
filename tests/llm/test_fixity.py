"""Fixity audit tests using synthetic, deliberately corrupted archives."""

import gzip
import io
from datetime import datetime
from itertools import accumulate

import pyarrow as pa
import pytest

from boreline.llm import fixity
from boreline.llm.fixity import audit_replicas, list_replica_files
from boreline.llm.warc import iter_extents, serialize_record, write_archives
from tests.llm.support import generate_text, table

FETCHED_AT = datetime(2024, 3, 1)
PLAIN_RECORDS = [
    serialize_record(
        str(i), f"http://example.com/{i}", generate_text(i, 40).encode(), FETCHED_AT
    )
    for i in range(60)
]
GZIPPED_RECORDS = [gzip.compress(record, mtime=0) for record in PLAIN_RECORDS]


def get_record_offsets(records):
    return [0, *accumulate(map(len, records))]


def corrupt_bytes(records, *offsets):
    content = bytearray(b"".join(records))
    for offset in offsets:
        content[offset] ^= 1
    return bytes(content)


def run_audit(spark, base_dir, replicas, **options):
    for replica, files in replicas.items():
        (base_dir / replica).mkdir()
        for name, content in files.items():
            (base_dir / replica / name).write_bytes(content)
    files_df = list_replica_files(
        spark, {replica: str(base_dir / replica) for replica in replicas}
    )
    invalid_df = spark.sql(
        "SELECT 'a', NULL, NULL, NULL UNION ALL SELECT NULL, 'x', 'x', 1"
    )
    findings = audit_replicas(
        files_df.union(files_df).union(invalid_df), list(replicas), **options
    ).collect()
    return sorted(
        (
            (row.file, row.replica, row.finding, row.offset, row.repair_from)
            for row in findings
        ),
        key=str,
    )


def test_pages_round_trip_through_archives(spark, tmp_path):
    rows = [
        (1, "http://a/é b\r\n", "é\r\n\r\nWARC/1.1"),
        (None, None, None),
        *[(2, "u", generate_text(1, 30_000))] * 2,
    ]
    pages_df = table(
        spark, rows, 1, page_id=pa.int64(), url=pa.string(), html=pa.string()
    )
    manifest = write_archives(
        pages_df, str(tmp_path), FETCHED_AT, file_bytes=1000
    ).collect()
    assert len(manifest) > 1 and sum(row.records for row in manifest) == 4
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path), FETCHED_AT)

    actual = []
    for row in manifest:
        content = (tmp_path / row.file).read_bytes()
        for extent in iter_extents(io.BytesIO(content), True):
            block = gzip.decompress(content[extent.offset :][: extent.length]).split(
                b"\r\n\r\n", 1
            )[1][:-4]
            actual.append(
                (extent.fields["warc-target-uri"], block.decode(), extent.sound)
            )
    target_uris = ["http://a/%C3%A9%20b%0D%0A", "about:blank", "u", "u"]
    assert sorted(actual) == sorted(
        (uri, row[2] or "", True) for uri, row in zip(target_uris, rows, strict=True)
    )


@pytest.mark.parametrize(
    "records", [PLAIN_RECORDS, GZIPPED_RECORDS], ids=["plain", "gzip"]
)
@pytest.mark.parametrize("span", [100, 777, 10**6])
def test_spans_cover_corrupt_file_without_gaps_or_overlaps(records, span):
    offsets = get_record_offsets(records)
    content = corrupt_bytes(records, 0, offsets[7] + 1, offsets[20] - 30)[:-9]
    stream = io.BytesIO(content)
    span_starts = range(0, len(content), span)
    extents = [
        extent
        for start in span_starts
        for extent in iter_extents(
            stream, records is GZIPPED_RECORDS, start, start + span
        )
    ]
    assert [extent.offset for extent in extents] == offsets[:-1]
    assert sum(extent.length for extent in extents) == len(content)
    assert [i for i, extent in enumerate(extents) if not extent.sound] == [0, 7, 19, 59]


def test_audit_locates_corrupt_missing_and_differing_records(strained, tmp_path):
    plain = b"".join(PLAIN_RECORDS)
    gzipped = b"".join(GZIPPED_RECORDS)
    small = b"".join(PLAIN_RECORDS[:2])
    tampered = plain.replace(b"example.com/30", b"example.org/30")
    replicas = {
        "a": {"1.warc": tampered, "2.warc.gz": gzipped, "3.warc": small},
        "b": {
            "1.warc": corrupt_bytes(
                PLAIN_RECORDS, get_record_offsets(PLAIN_RECORDS)[6] - 20
            ),
            "2.warc.gz": b"".join(GZIPPED_RECORDS[:-1]),
            "3.warc": small,
        },
        "c": {
            "1.warc": plain,
            "2.warc.gz": corrupt_bytes(
                GZIPPED_RECORDS, get_record_offsets(GZIPPED_RECORDS)[41] + 50
            ),
        },
    }
    assert run_audit(
        strained, tmp_path, replicas, range_bytes=2000, fan_out=8, span_bytes=9000
    ) == [
        ("1.warc", "a", "differs", get_record_offsets(PLAIN_RECORDS)[30], "b"),
        ("1.warc", "b", "corrupt", get_record_offsets(PLAIN_RECORDS)[5], "a"),
        ("1.warc", "c", "intact", None, None),
        ("2.warc.gz", "a", "intact", None, None),
        ("2.warc.gz", "b", "missing", get_record_offsets(GZIPPED_RECORDS)[59], "a"),
        ("2.warc.gz", "c", "corrupt", get_record_offsets(GZIPPED_RECORDS)[41], "a"),
        ("3.warc", "a", "intact", None, None),
        ("3.warc", "b", "intact", None, None),
        ("3.warc", "c", "missing", 0, "a"),
        ("3.warc", "c", "missing", len(PLAIN_RECORDS[0]), "a"),
    ]


def test_shifted_records_are_not_reported_as_corrupt(spark, tmp_path):
    plain = b"".join(PLAIN_RECORDS)
    offsets = get_record_offsets(PLAIN_RECORDS)
    modified_files = {
        "deleted.warc": b"".join(PLAIN_RECORDS[:3] + PLAIN_RECORDS[4:]),
        "inserted.warc": plain[: offsets[9]] + b"noise" + plain[offsets[9] :],
        "swapped.warc": b"".join(PLAIN_RECORDS[::-1]),
    }
    intact_files = dict.fromkeys(modified_files, plain)
    replicas = {
        "a": modified_files | {"lost.warc": b"x" + PLAIN_RECORDS[0]},
        "b": intact_files | {"lost.warc": PLAIN_RECORDS[0]},
        "c": intact_files,
    }
    assert [
        row for row in run_audit(spark, tmp_path, replicas) if row[2] != "intact"
    ] == [
        ("deleted.warc", "a", "missing", offsets[3], "b"),
        ("inserted.warc", "a", "corrupt", offsets[9], None),
        ("lost.warc", "a", "corrupt", 0, None),
        ("lost.warc", "c", "missing", 1, "a"),
        *[("swapped.warc", replica, "reordered", None, None) for replica in "abc"],
    ]


def test_audit_traverses_only_mismatched_branch(spark, tmp_path, monkeypatch):
    original_judge, leaf_counts = fixity._judge, []
    monkeypatch.setattr(
        fixity,
        "_judge",
        lambda leaves_df, names: leaf_counts.append(leaves_df.count())
        or original_judge(leaves_df, names),
    )
    replicas = {
        "a": {
            "f g.warc": corrupt_bytes(
                PLAIN_RECORDS, get_record_offsets(PLAIN_RECORDS)[33] - 9
            )
        },
        "b": {"f g.warc": b"".join(PLAIN_RECORDS)},
    }
    findings = run_audit(spark, tmp_path, replicas, range_bytes=1000, fan_out=8)
    assert findings == [
        ("f g.warc", "a", "corrupt", get_record_offsets(PLAIN_RECORDS)[32], "b"),
        ("f g.warc", "b", "intact", None, None),
    ]
    assert leaf_counts[0] <= 4


def test_empty_input_produces_no_files_or_findings(spark, tmp_path):
    pages_df = table(spark, [], page_id=pa.int64(), url=pa.string(), html=pa.string())
    files_df = write_archives(pages_df, str(tmp_path), FETCHED_AT).selectExpr(
        "*", "'a' AS replica"
    )
    assert audit_replicas(files_df, ["a", "b"]).count() == 0
