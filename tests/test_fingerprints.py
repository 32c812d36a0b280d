"""Test that fingerprints detect any change to a season's rows and that the ledger skips unchanged files."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from bracketloom.session import create_small_df
from bracketloom.sources.archive import Archive
from bracketloom.sources.fingerprints import FingerprintLedger, compute_fingerprints
from tests.archives import make_arrow_table, make_game, rank

SOURCE_NAMES = ("regular_games", "rankings")


@pytest.fixture
def deliver(tmp_path):
    def write_source_file(
        source_name: str, file_stem: str, rows: list[dict], mtime: int
    ) -> Path:
        path = (
            tmp_path / "an archive" / f"{source_name}.parquet" / f"{file_stem}.parquet"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table(source_name, rows), path)
        os.utime(path, (mtime, mtime))
        return path

    return write_source_file


@pytest.fixture
def archive(spark, tmp_path, deliver) -> Archive:
    deliver(
        "regular_games",
        "first",
        [make_game(1, 2), make_game(2, 1, season=2021)],
        mtime=1000,
    )
    deliver("rankings", "first", [rank("POM", 1, 5)], mtime=1000)
    deliver("rankings", "unwanted", [rank("XYZ", 1, 5)], mtime=500)
    return Archive(spark, str(tmp_path / "an archive"))


@pytest.fixture
def ledger(spark, tmp_path) -> FingerprintLedger:
    return FingerprintLedger(spark, str(tmp_path / "ledger"))


def select_source_rows(archive: Archive) -> dict:
    return {
        "regular_games": archive["regular_games"],
        "rankings": archive["rankings"].where("system_name = 'POM'"),
    }


def get_ledger_fingerprints(ledger: FingerprintLedger, archive: Archive):
    return ledger.fingerprints(
        {name: archive.listing(name) for name in SOURCE_NAMES},
        select_source_rows(archive),
    )


def test_fingerprint_ignores_row_order_but_detects_duplicates_and_null_position(spark):
    rows = [(1, 5, None), (1, 6, 7)]
    variants = {
        "base": rows,
        "reversed": rows[::-1],
        "repeated": rows * 3,
        "moved": [(1, None, 5), rows[1]],
    }
    fingerprints = compute_fingerprints(
        {
            name: create_small_df(spark, variants[name], "season int, a int, b int")
            for name in variants
        }
    )
    assert (
        fingerprints["base", 1] == fingerprints["reversed", 1]
        and len(set(fingerprints.values())) == 3
    )


def test_ledger_matches_full_scan_after_files_are_added_modified_and_deleted(
    archive, ledger, deliver
):
    snapshots = []

    def snapshot_and_verify():
        snapshots.append(get_ledger_fingerprints(ledger, archive))
        assert snapshots[-1] == compute_fingerprints(select_source_rows(archive))

    snapshot_and_verify()
    backdated_path = deliver(
        "regular_games",
        "backdated",
        [make_game(3, 4), make_game(3, 4, season=1999)],
        mtime=10,
    )
    snapshot_and_verify()
    deliver("rankings", "first", [rank("POM", 1, 6)], mtime=1001)
    snapshot_and_verify()
    backdated_path.unlink()
    snapshot_and_verify()
    assert len({tuple(sorted(snapshot.items())) for snapshot in snapshots}) == 4
    assert len(ledger.superseded_folders()) == 2


def test_file_replaced_during_refresh_loses_no_rows(archive, ledger, deliver):
    listings = {name: archive.listing(name) for name in SOURCE_NAMES}
    deliver("rankings", "first", [rank("POM", 1, 6)] * 2, mtime=1001)
    expected = compute_fingerprints(select_source_rows(archive))
    assert (
        ledger.fingerprints(listings, select_source_rows(archive))
        == expected
        == get_ledger_fingerprints(ledger, archive)
    )


def test_ledger_does_not_reread_tracked_files(archive, ledger, deliver):
    before = get_ledger_fingerprints(ledger, archive)
    for path in Path(archive.folder).glob("*/*.parquet"):
        # Deliberately corrupt each file, preserving its size and mtime, so any attempt to read it fails.
        file_stat = path.stat()
        path.write_bytes(bytes(file_stat.st_size))
        os.utime(path, (file_stat.st_mtime, file_stat.st_mtime))
    assert (
        get_ledger_fingerprints(ledger, archive) == before
        and ledger.superseded_folders() == []
    )
    deliver("rankings", "second", [rank("POM", 2, 9, season=2022)], mtime=2000)
    after = get_ledger_fingerprints(ledger, archive)
    assert after.items() > before.items() and after.keys() - before.keys() == {
        ("rankings", 2022)
    }
