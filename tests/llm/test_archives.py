import gzip
import re
import shutil
from collections import Counter
from itertools import groupby

import pytest
from pyspark.errors import AnalysisException

from flightlake.llm import fixity, warc
from flightlake.scratch import new_scratch_folder
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_df,
    make_prose,
    with_clashing_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.fixture
def archive(spark, tmp_path):
    """Write a multi-file archive and a copy of it, and return the index and both replica paths."""
    pages = [
        (page_id, f"http://site.test/{page_id}", make_prose(page_id, 40))
        for page_id in range(120)
    ]
    index = warc.write_archive(
        make_df(spark, pages, PAGES_SCHEMA).coalesce(1),
        tmp_path / "first",
        file_bytes=11_000,
    )
    shutil.copytree(tmp_path / "first", tmp_path / "second")
    return index, {name: str(tmp_path / name) for name in ("first", "second")}


def test_edge_case_pages_round_trip_as_well_formed_warc_records(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\n\r\n", make_prose(0, 300_000)]
    pages = [
        (page_id, "http://site.test/é", html) for page_id, html in enumerate(texts)
    ]
    pages += [
        (None, None, None),
        (1, "http://site.test/\r\nInjected: 1", "x"),
        pages[3],
    ]
    archive_dir = tmp_path / "odd name%20"
    index = warc.write_archive(
        with_clashing_columns(make_df(spark, pages, PAGES_SCHEMA)), archive_dir
    )
    assert Counter(
        map(tuple, warc.read_archive(index, archive_dir).collect())
    ) == Counter(pages)

    remaining = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive_dir.glob("*.warc.gz")
    )
    n_records = 0
    while remaining:
        header, _, remaining = remaining.partition(b"\r\n\r\n")
        length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
        assert header.startswith(b"WARC/1.1\r\n") and header.count(b"\r\n") == 7
        assert remaining[length : length + 4] == b"\r\n\r\n"
        remaining = remaining[length + 4 :]
        n_records = n_records + 1
    assert n_records == len(pages)
    with pytest.raises(AnalysisException):
        warc.write_archive(make_df(spark, pages, PAGES_SCHEMA), archive_dir)


def test_audit_locates_each_type_of_corruption(archive, tmp_path):
    index, replicas = archive
    entries = index.orderBy("file", "number").collect()
    flipped, truncated, extended, missing, *_ = (
        list(rows) for _, rows in groupby(entries, lambda row: row.file)
    )
    # Inject synthetic corruption into a copy of the archive.
    corrupt_dir = tmp_path / "damaged"
    shutil.copytree(
        replicas["first"], corrupt_dir, ignore=shutil.ignore_patterns(missing[0].file)
    )
    data = bytearray((corrupt_dir / flipped[0].file).read_bytes())
    data[0] ^= 1
    data[flipped[17].offset - 1] ^= 1
    (corrupt_dir / flipped[0].file).write_bytes(data)
    (corrupt_dir / truncated[0].file).write_bytes(
        (corrupt_dir / truncated[0].file).read_bytes()[: truncated[-2].offset + 5]
    )
    (corrupt_dir / extended[0].file).write_bytes(
        (corrupt_dir / extended[0].file).read_bytes() + b"more"
    )

    audit = fixity.audit_replicas(
        index, replicas | {"second": str(corrupt_dir)}, fan_out=3
    ).collect()
    assert len(audit) == 2 * len(entries) + 1
    expected = {
        flipped[0].page_id: "altered",
        flipped[16].page_id: "altered",
        truncated[-2].page_id: "truncated",
    }
    expected |= {None: "trailing"} | {
        row.page_id: "missing" for row in [truncated[-1], *missing]
    }
    actual = {
        (row.replica, row.page_id): row.status
        for row in audit
        if row.status != "intact"
    }
    assert actual == {
        ("second", page_id): status for page_id, status in expected.items()
    }


def test_merkle_diff_skips_subtrees_with_matching_roots(spark, archive):
    index, replicas = archive
    leaves = fixity.hash_replica_leaves(
        fixity.build_expected_leaves(index), replicas["second"]
    )
    trees = fixity.MerkleTrees.build(leaves, new_scratch_folder(spark, "trees"), 4)
    assert trees.roots.count() == index.select("file").distinct().count()
    root_only_trees = fixity.MerkleTrees(
        [*(level.limit(0) for level in trees.levels[:-1]), trees.roots], 4
    )
    assert trees.leaves_unlike(root_only_trees).isEmpty()


def test_audit_handles_duplicate_index_rows_and_null_digests(archive):
    index, replicas = archive
    null_digest_df = index.filter("page_id = 1").selectExpr(
        "* EXCEPT (digest)", "binary(NULL) AS digest"
    )
    edge_case_index = with_clashing_columns(
        index.union(index.filter("page_id = 0")).union(null_digest_df)
    )
    audit = fixity.audit_replicas(edge_case_index, {"only": replicas["first"]})
    assert Counter(row.status for row in audit.collect()) == {
        "intact": 121,
        "unverifiable": 1,
    }


def test_empty_input_returns_empty_audit(spark, tmp_path):
    index = warc.write_archive(make_df(spark, [], PAGES_SCHEMA), tmp_path)
    assert fixity.audit_replicas(index, {"only": str(tmp_path)}).collect() == []
