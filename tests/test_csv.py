import pytest

from sensekit.sources.csv import read_sensor_csv


def test_escaped_quotes_mapping_and_devices(spark, tmp_path):
    folder = tmp_path / "screen"
    folder.mkdir()
    (folder / "part-0.csv").write_text(
        "_id,ts,device,status,note\n"
        '1,100,a,3,"said \\"hi\\", then left"\n'
        '2,200,b,2,"x"\n'
        '3,300,z,1,""\n'
    )
    devices = spark.createDataFrame([("a",), ("b",)], "device_id string")
    mapping = {"timestamp": "ts", "device_id": "device", "screen_status": "status", "note": "note"}
    got = read_sensor_csv(spark, str(folder), mapping, devices, "_id long, ts long, device string, status int, note string")
    assert got.columns == ["timestamp", "device_id", "screen_status", "note"]
    rows = sorted(got.collect())
    assert [(r.timestamp, r.device_id) for r in rows] == [(100, "a"), (200, "b")]
    assert rows[0].note == 'said "hi", then left'


def test_missing_mapped_column_is_an_error(spark, tmp_path):
    folder = tmp_path / "calls"
    folder.mkdir()
    (folder / "part-0.csv").write_text("ts,device\n1,a\n")
    with pytest.raises(ValueError):
        read_sensor_csv(spark, str(folder), {"timestamp": "ts", "call_type": "type"})
