"""Test that CSV columns are resolved by each file's own header when the schema is inferred."""

from tests.support import assert_rows, write_lines
from tierforge import BronzeLayer, FileSource, load_bronze, schema_hints


def load_and_read_bronze(warehouse, landing):
    layer = BronzeLayer(
        "bronze", FileSource((str(landing),), "csv", schema_hints({"id": "int"}))
    )
    return (
        load_bronze(layer, warehouse).read().drop("_ingestion_time", "_corrupt_record")
    )


def test_handles_reordered_added_missing_and_duplicate_columns_in_later_files(
    warehouse, landing
):
    write_lines(landing / "1.csv", "id,name", "1,bolt", "id,name", end="\r\n")
    write_lines(landing / "2.csv", "", '"name",id,size', "nut,2,M8")
    assert load_and_read_bronze(warehouse, landing).columns == [
        "id",
        "name",
        "size",
        "_rescued_data",
    ]

    write_lines(landing / "3.csv", "colour,ID", "red,x")
    write_lines(landing / "4.csv", "id,,ID,_c4", "4,a,b,c,d")
    write_lines(landing / "5.csv", "id,name")
    assert_rows(
        load_and_read_bronze(warehouse, landing),
        [
            (1, "bolt", None, None),
            (None, "name", None, '{"id":"id"}'),
            (2, "nut", "M8", None),
            (None, None, None, '{"id":"x","colour":"red"}'),
            (4, None, None, '{"_c1":"a","_c2":"b","_c3":"c","_c4":"d"}'),
        ],
    )


def test_file_split_across_partitions_uses_single_header(warehouse, landing, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 500,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    write_lines(landing / "1.csv", "name,id", *(f"n{i},{i}" for i in range(300)))
    assert_rows(
        load_and_read_bronze(warehouse, landing),
        [(f"n{i}", i, None) for i in range(300)],
    )


def test_empty_directory_creates_empty_table_from_schema_hints(warehouse, landing):
    landing.mkdir()
    assert load_and_read_bronze(warehouse, landing).columns == ["id", "_rescued_data"]
    assert_rows(load_and_read_bronze(warehouse, landing), [])
