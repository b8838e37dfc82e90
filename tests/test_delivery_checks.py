import hashlib
import re
from collections import Counter, defaultdict
from xml.parsers import expat

import pytest

from aidlake.analytics.jobs import approx_distinct_beneficiaries
from aidlake.operators.parsing import parse_deliveries
from aidlake.plans import archive as archiving
from aidlake.quality import jobs
from aidlake.quality.census import profile_element_paths
from aidlake.quality.repairs import write_repaired_archive
from aidlake.schema import AID_FIELDS, AMOUNT_FIELDS
from aidlake.sources.datasets import archive_path, read_archive
from aidlake.sources.deliveries import Deliveries
from aidlake.sources.digests import compute_content_digests
from aidlake.sources.framing import repair_blocks
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.samples import (
    make_archive_df,
    archive_rows,
    make_deliveries,
    document,
    simple_aid,
    write_tree,
)
from tests.test_parsing import MALFORMED_FILES, WELL_FORMED_FILES

# Synthetic document with two raw and two escaped control characters.
DIRTY_XML = document(simple_aid("1")).replace(
    b"<COR>", b"<COR>\x01&#x0B;&amp;#2;&#0002;\x1f&#65;"
)


@pytest.fixture
def linking_dir(spark, tmp_path, monkeypatch):
    """Archive one file inline, with links to a duplicate, a different file and two missing files."""
    target_path = archive_path(str(tmp_path))
    archiving.archive_new_files(
        spark, write_tree(tmp_path / "a", {"held.xml": DIRTY_XML}), target_path
    )
    monkeypatch.setattr(archiving, "LARGEST_ROW_BYTES", 10)
    files = dict.fromkeys(["co%py.xml", "lost1.xml", "lost2.xml"], DIRTY_XML)
    files["other.xml"] = DIRTY_XML.replace(b"&#65;", b"&#66;")
    archiving.archive_new_files(spark, write_tree(tmp_path / "b", files), target_path)
    for path in (tmp_path / "b").glob("lost*"):
        path.unlink()
    return str(tmp_path)


def test_repair_report(spark, data_dir):
    expected = []
    for file in brute_force.xml_files(data_dir):
        repaired, raw_count, escaped_count = brute_force.sanitize_xml(file["content"])
        digest = hashlib.sha256(repaired).hexdigest()
        expected.append(
            (
                file["path"],
                len(file["content"]),
                len(repaired),
                raw_count,
                escaped_count,
                digest,
            )
        )
    assert_same_rows(jobs.xml_sanitize(spark, data_dir), expected)


def test_repaired_archive_preserves_all_allowed_bytes(spark, tmp_path):
    write_repaired_archive(
        make_archive_df(spark, {"a.xml": bytes(range(256))}), f"{tmp_path}/out"
    )
    repaired = spark.read.parquet(f"{tmp_path}/out").first()
    assert repaired.content == b"\t\n\r" + bytes(range(32, 256))


def test_repair_is_independent_of_block_boundaries():
    content = DIRTY_XML + b"&\x01#2; &#&#3;4; &#x1"
    for size in range(1, 12):
        blocks = [
            content[start : start + size] for start in range(0, len(content), size)
        ]
        repaired, raw_counts, escaped_counts = zip(*repair_blocks(blocks))
        assert (
            b"".join(repaired),
            sum(raw_counts),
            sum(escaped_counts),
        ) == brute_force.sanitize_xml(content)


def test_linked_files_are_repaired_into_loadable_copies(spark, linking_dir, tmp_path):
    expected = [(f"{linking_dir}/b/lost{n}.xml", *[None] * 5) for n in (1, 2)]
    source_files = list(tmp_path.glob("[ab]/*.xml"))
    for file in source_files:
        repaired = brute_force.sanitize_xml(file.read_bytes())[0]
        digest = hashlib.sha256(repaired).hexdigest()
        expected.append((str(file), len(DIRTY_XML), len(repaired), 2, 2, digest))
    assert_same_rows(
        jobs.xml_sanitize(spark, linking_dir, f"{linking_dir}/out"), expected
    )

    for file in source_files:
        file.unlink()
    repaired_deliveries = Deliveries.in_archive(
        spark.read.parquet(f"{linking_dir}/out/repaired_files")
    )
    totals = parse_deliveries(repaired_deliveries).totals
    assert (totals.aiuti, totals.failed_files) == (3, 2)


def test_detects_duplicates_across_linked_and_inline_files(spark, linking_dir):
    expected_duplicate = (
        f"{linking_dir}/b/co%py.xml",
        f"{linking_dir}/a/held.xml",
        len(DIRTY_XML),
        False,
    )
    assert_same_rows(jobs.xml_resent_files(spark, linking_dir), [expected_duplicate])

    digests_df = compute_content_digests(
        read_archive(spark, linking_dir), block_bytes=50
    )
    inline, duplicate, missing, _, other = [
        row.digest for row in digests_df.orderBy("path").collect()
    ]
    assert inline == duplicate != other and other and missing is None


def test_amount_audit(spark, data_dir):
    metrics = defaultdict(lambda: [0, 0, 0, 0, 0.0])
    for record in brute_force.delivered_records(data_dir):
        for instrument in record.instrument_texts:
            for field in AMOUNT_FIELDS:
                text, row = instrument[field], metrics[instrument["anno"], field]
                if not text:
                    row[0] += 1
                elif brute_force.is_number(text):
                    row[1] += 1
                elif re.fullmatch(r"-?(\d+|\d{1,3}(\.\d{3})+),\d\d?", text, re.ASCII):
                    row[2] += 1
                    row[4] += float(text.replace(".", "").replace(",", "."))
                else:
                    row[3] += 1
    expected = [(*key, *row) for key, row in metrics.items()]
    assert_same_rows(jobs.xml_amount_audit(spark, data_dir), expected)


def test_change_report(spark, data_dir):
    stored_by_key = defaultdict(list)
    for row in brute_force.read_table_rows(data_dir, "aiuti"):
        stored_by_key[row["car"], row["cor"]].append(row)
    expected = []
    for key, record in brute_force.get_latest_records(
        brute_force.delivered_records(data_dir)
    ).items():
        differences = [
            {c for c in AID_FIELDS if row[c] != record.aid[c]}
            for row in stored_by_key[key]
        ]
        status = (
            "new" if not differences else "changed" if all(differences) else "unchanged"
        )
        changed_columns = sorted(set.intersection(*differences)) if differences else []
        expected.append((*key, record.path, status, len(differences), changed_columns))
    assert_same_rows(jobs.delivery_change_report(spark, data_dir), expected)


def get_parse_outcome(content):
    """Return the expected parse outcome. An error inside a record, before EOF, is a broken record."""
    if not content or brute_force.parse_xml(content) is not None:
        return "loaded" if content else "empty"
    repaired = brute_force.sanitize_xml(content)[0]
    parser = expat.ParserCreate()
    try:
        parser.Parse(repaired, False)
    except expat.ExpatError:
        record_tags = re.findall(rb"<(/?)AIUTO[\s>]", repaired[: parser.ErrorByteIndex])
        if record_tags[-1:] == [b""]:
            return "broken_record"
    return "broken_document"


def test_failure_summary(spark, data_dir):
    groups = defaultdict(dict)
    for file in brute_force.xml_files(data_dir):
        tables = brute_force.flatten_records(brute_force.parse_file_records(file) or [])
        metrics = [1, len(file["content"]), *map(len, tables.values())]
        groups[f"{file['modified_at']:%Y-%m}", get_parse_outcome(file["content"])][
            file["path"]
        ] = metrics
    assert len({key[1] for key in groups}) == 4
    expected = [
        (*key, *map(sum, zip(*group.values())), min(group))
        for key, group in groups.items()
    ]
    assert_same_rows(jobs.xml_failure_summary(spark, data_dir), expected)


@pytest.mark.parametrize("job", [jobs.xml_sanitize, approx_distinct_beneficiaries])
def test_rerun_into_same_output_dir_is_idempotent(spark, odd_dir, tmp_path, job):
    first_run_rows = job(spark, odd_dir, str(tmp_path)).collect()
    assert_same_rows(job(spark, odd_dir, str(tmp_path)), first_run_rows)


def expected_file_stats(files):
    def iter_element_paths(node, prefix=""):
        yield prefix + node.tag
        for child in node:
            yield from iter_element_paths(child, f"{prefix}{node.tag}/")

    occurrences_by_path = defaultdict(list)
    for file in files:
        root = brute_force.parse_xml(file["content"])
        for path, count in Counter(
            iter_element_paths(root) if root is not None else []
        ).items():
            occurrences_by_path[path].append((file["modified_at"].date(), count))
    return [
        (
            path,
            sum(count for _, count in occurrences),
            len(occurrences),
            min(occurrences)[0],
            max(occurrences)[0],
        )
        for path, occurrences in occurrences_by_path.items()
    ]


def test_element_census(spark, data_dir):
    expected = expected_file_stats(brute_force.xml_files(data_dir))
    assert_same_rows(jobs.xml_element_census(spark, data_dir), expected)


@pytest.mark.parametrize("chunk_bytes", [50, 1 << 20])
def test_element_paths_are_tracked_across_chunk_boundaries(spark, chunk_bytes):
    files = {
        f"{name}.xml": content
        for name, content in (WELL_FORMED_FILES | MALFORMED_FILES).items()
    }
    profile_df = profile_element_paths(
        make_deliveries(spark, files, chunk_bytes=chunk_bytes)
    )
    assert_same_rows(profile_df, expected_file_stats(archive_rows(files)))
