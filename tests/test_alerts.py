"""The log of disagreement alerts over batches that arrive late, again, or after a broken run."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from geoconcord.sources import feeds
from geoconcord.sources.store import TableStore
from geoconcord.streaming import refresh

KEYS = {"near": "1000100001", "far": "1000100002"}


def _batch(spark, schemas, rows):
    """Tagged vendor rows from (vendor, well, longitude, version)."""
    frames = []
    for vendor, well, lon, version in rows:
        key, time = KEYS[well], F.lit(f"2026-01-01 00:00:00.00000{version}").cast("timestamp")
        values = {
            "OCC": {"county": F.lit(well), "fetched_at": time, "attributes": F.lit(
                f'{{"objectid": {key[-1]}, "api": {key}, "sh_lon": {lon}, "sh_lat": 36.0}}')},
            "ENV": {"WellID": F.lit(int(key)), "API_UWI_Unformatted": F.lit(key), "Longitude": F.lit(lon), "Latitude": F.lit(36.0)},
            "SP": {"API": F.lit(key + "0000"), "Regulatory_API": F.lit(key), "Longitude": F.lit(str(lon)), "Latitude": F.lit("36.0")},
        }[vendor]
        row = F.struct(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas[vendor]])
        frames.append(spark.range(1).select(F.lit(vendor).alias("vendor"), F.to_json(row, refresh.JSON_OPTIONS).alias("row")))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def test_each_alert_is_logged_once(spark, small_tables, scratch):
    schemas = {v: refresh.schema_of(spark, small_tables, t)
               for v, t in (("OCC", feeds.OCC_TABLE), ("ENV", feeds.ENV_TABLE), ("SP", feeds.SP_TABLE))}
    batches = [
        [("ENV", "near", -97.0, 1), ("SP", "near", -97.0, 1), ("ENV", "far", -97.0, 1), ("SP", "far", -97.0, 1)],
        [("OCC", "near", -97.0, 5), ("OCC", "far", -97.1, 5)],   # the second well's vendors come to disagree
        [("OCC", "far", -97.1, 4)],                              # an older fetch arrives late
        [("OCC", "far", -97.2, 6)],                              # fetched a microsecond later: farther away
        [("OCC", "far", -97.0, 7)],                              # and corrected
        [("OCC", "far", -97.3, 8)],                              # wrong once more
    ]
    store = TableStore(spark, scratch)
    log = lambda: [tuple(r) for r in store.read("stream", refresh.ALERT_EVENTS).orderBy("batch_id")
                   .select("batch_id", "uwi_10", "event").collect()]
    for number, rows in enumerate(batches):
        batch = _batch(spark, schemas, rows)
        if number == 3:
            refresh.refresh_gold(store, schemas, batch, number)  # this run breaks off before it logs alerts
        for _ in range(2):                                       # every batch comes again
            refresh.log_alerts(store, refresh.refresh_gold(store, schemas, batch, number), number)
        alerts = refresh.open_alerts(store.read("stream", refresh.ALERT_EVENTS)).collect()
        assert [r.uwi_10 for r in alerts] == ([] if number in (0, 4) else [KEYS["far"]])
    assert log() == [(1, KEYS["far"], "raised"), (3, KEYS["far"], "changed"), (4, KEYS["far"], "withdrawn"), (5, KEYS["far"], "raised")]
    assert 26_000 < alerts[0].max_distance_m < 28_000
    assert store.read("stream", refresh.RAW_TABLES["OCC"]).count() == 6


def _page(*features, error=None):
    """A landed agency row as JSON text per (county, feature, well key, hour of fetch), made up for the test."""
    row = lambda county, feature, key, hour: {"county": county, "result_offset": 0, "fetched_at": f"2026-01-01T{hour:02}:00:00.000000Z",
                                              "attributes": json.dumps({"objectid": feature, "api": key, "sh_lon": -97.0, "sh_lat": 36.0})}
    failed = [{"county": error, "result_offset": 0, "fetched_at": "2026-01-02T00:00:00.000000Z", "error": "{}"}] if error else []
    return [("OCC", json.dumps(r)) for r in [*(row(*f) for f in features), *failed]]


def test_a_batch_touches_the_keys_of_its_features(spark, small_tables, scratch):
    schemas = {v: refresh.schema_of(spark, small_tables, t)
               for v, t in (("OCC", feeds.OCC_TABLE), ("ENV", feeds.ENV_TABLE), ("SP", feeds.SP_TABLE))}
    vendor = ("ENV", json.dumps({"WellID": 1, "API_UWI_Unformatted": "1000100003", "Longitude": -97.0, "Latitude": 36.0}))
    batches = [
        ([*_page(("A", 1, 1000100001, 5), ("B", 1, 1000100003, 4), ("A", 2, 1000100002, 5)), vendor], "123", ""),
        (_page(("A", 2, 1000100002, 6)), "2", ""),
        (_page(error="A"), "123", "3"),  # the first feature falls back to the other county's page, and so to another key
    ]
    store = TableStore(spark, scratch)
    for number, (rows, touched, located) in enumerate(batches):
        keys = refresh.refresh_gold(store, schemas, spark.createDataFrame(rows, "vendor string, row string"), number)
        assert sorted(r.uwi_10[-1] for r in keys.collect()) == list(touched)
        assert [r.uwi_10[-1] for r in store.read("stream", refresh.GOLD_OUT).collect()] == list(located)
