"""The election-night reconciliation deals stations out among tasks."""

from urnestat.plans import election_night
from tests.builders import cand, frame, line


def test_stations_are_dealt_out_before_their_panels_are_summed(spark, monkeypatch):
    monkeypatch.setattr(election_night, "STATIONS_AT_ONCE", 3)
    numbers = [f"{i:04d}" for i in range(1, 7)]
    sheets = frame(spark, "ballot_sheets", [line(2022, "1", [cand("A", 60, 1), cand("B", 40, 2)], i, station=n)
                                            for i, n in enumerate([*numbers, numbers[0]])])
    messages = frame(spark, "station_feed", [
        {"report_id": i, "code_departement": "59", "code_commune": "1", "code_bvote": n, "revision": 1,
         "inscrits": 100, "votants": 100, "exprimes": 100, "voix": [60, 40] if i else [61, 39]} for i, n in enumerate(numbers)])
    found = election_night.reconcile_stations(messages, sheets)
    assert found.rdd.getNumPartitions() == 5  # thirteen lines and messages
    assert sorted(map(tuple, found.collect())) == [
        ("59001", n, "equal" if i else "different", 0, 0, 0, 0 if i else 2) for i, n in enumerate(numbers)]
