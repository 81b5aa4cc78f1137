"""The JSON file load and the check of payloads against a declared schema."""

import json

from pyspark.sql.types import StructType

from lifeline.operators.schema_drift import schema_drift
from lifeline.streaming.json_files import load_json_files, loaded_files

PAYLOAD = "name string, level int, guild struct<name:string,rank:string>, houses array<struct<town:string,size:int>>"


def test_each_file_is_loaded_once(spark, tmp_path):
    landing = tmp_path / "landing"

    def land(day, name, objects):
        (landing / day).mkdir(parents=True, exist_ok=True)
        (landing / day / f"{name}.json").write_text(json.dumps(objects, indent=1))

    def load():
        load_json_files(spark, str(landing), StructType.fromDDL(PAYLOAD), str(tmp_path / "table"), str(tmp_path / "log"))
        return spark.read.parquet(str(tmp_path / "table"))

    land("2026-01-01", "a", [{"name": "x", "level": 3, "unknown": 1}, {"name": "x", "level": 3}])
    land("2026-01-02", "b", [{"level": None, "guild": {"rank": "r", "more": 2}}])
    assert load().count() == 3
    land("2026-01-01", "late", [{"name": "y"}])
    table = load()
    assert load().count() == table.count() == 4
    files = {(r.source_file_path.rsplit("/", 1)[1], str(r.source_file_date), r.rows) for r in loaded_files(table).collect()}
    assert files == {("a.json", "2026-01-01", 2), ("b.json", "2026-01-02", 1), ("late.json", "2026-01-01", 1)}
    row = table.where("source_file_date = '2026-01-02'").first()
    assert (row.name, row.level, row.guild.name, row.guild.rank, row.houses) == (None, None, None, "r", None)
    assert len(row.raw_file_id) == 40


def test_drift_findings(spark):
    whole = {"name": "x", "level": 1, "guild": None, "houses": []}
    objects = [
        (1, whole), (1, None), (2, whole | {"Level": 1}), (2, whole | {"level": "1", "guild": {"name": "g", "role": 1}}),
        (3, {"name": 1, "level": 2.5, "guild": [], "houses": [{"town": "t", "size": 1}, {"town": 1}, {"town": 2, "size": None}, None]}),
        (3, whole | {"level": True}), (4, {}), (5, [1])]
    rows = [(day, None if o is None else json.dumps(o)) for day, o in objects] + [(6, "{not json")]
    found = schema_drift(spark.createDataFrame(rows, "day int, text string"), "text", StructType.fromDDL(PAYLOAD), ["day"])
    assert {tuple(r) for r in found.collect()} == {
        (2, "Level", "unknown", 1), (2, "level", "wrong_type", 1), (2, "guild.role", "unknown", 1), (2, "guild.rank", "missing", 1),
        (3, "name", "wrong_type", 1), (3, "level", "wrong_type", 2), (3, "guild", "wrong_type", 1),
        (3, "houses.size", "missing", 1), (3, "houses.town", "wrong_type", 1),
        (4, "name", "missing", 1), (4, "level", "missing", 1), (4, "guild", "missing", 1), (4, "houses", "missing", 1),
        (5, "", "wrong_type", 1), (6, "", "wrong_type", 1)}
