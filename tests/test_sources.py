"""Readers and sinks: declared schemas, dump repair, CSV and Parquet round trips."""

import os

import pytest
from pyspark.sql import functions as F

from pairmatch.session import run_dir
from pairmatch.sources import catalog, files, image_dump, schemas


def test_schema_mismatch_is_rejected(spark, tmp_path):
    path = str(tmp_path / "listing_pairs.parquet")
    spark.createDataFrame([(1, 2, "x")], "left_id bigint, right_id bigint, target string") \
        .write.parquet(path)
    with pytest.raises(catalog.SchemaMismatch):
        catalog.read_table(spark, str(tmp_path), "listing_pairs")
    path2 = str(tmp_path / "eval_labels.parquet")
    spark.createDataFrame([(1, 2)], "left_id bigint, right_id bigint").write.parquet(path2)
    with pytest.raises(catalog.SchemaMismatch):
        catalog.read_table(spark, str(tmp_path), "eval_labels")


def test_dump_repair(spark):
    # Printed arrays as a notebook export writes them; the values are made up for the test.
    rows = [
        ("7", "[array([0.1, 2., -3.e-05]) array([1., 0.,\n  0.])]", "", 0),
        ("item_id", "main_image", "extra_images", 1),
        (" 8 ", "[array([1e3, .5], dtype=float32)]", None, 2),
        ("x9", "[array([1.])]", None, 2),
        ("10", "   ", "[]", 3),
    ]
    dump = spark.createDataFrame(rows, schemas.IMAGE_DUMP)
    typed, quarantine = image_dump.repair(dump)
    got = {r["item_id"]: r for r in typed.collect()}
    assert set(got) == {7, 8, 10}
    assert got[7]["main_image"] == [[pytest.approx(0.1), 2.0, pytest.approx(-3e-05)], [1.0, 0.0, 0.0]]
    assert got[7]["extra_images"] is None
    assert got[8]["main_image"] == [[1000.0, 0.5]]
    assert got[10]["main_image"] is None
    assert [r["item_id"] for r in quarantine.collect()] == ["x9"]


def test_predictions_round_trip_full_precision(spark):
    df = spark.createDataFrame([(1, 2, 0.1 + 0.2), (1, 2, 1 / 3), (3, 4, 1e-17)],
                               files.PREDICTIONS)
    path = run_dir(spark, "test_predictions")
    files.write_predictions(df, path)
    back = files.read_predictions(spark, path)
    assert sorted(back.collect()) == sorted(df.collect())
    header = [f for f in os.listdir(path.replace("file:", "")) if f.endswith(".csv")]
    with open(os.path.join(path.replace("file:", ""), header[0])) as fh:
        assert fh.readline().strip() == "left_id,right_id,score"


def test_append_accumulates(spark):
    df = spark.createDataFrame([(1, 2, 1), (1, 2, 1)], schemas.LISTING_PAIRS)
    path = run_dir(spark, "test_append")
    for _ in range(3):
        files.append_parquet(df, path)
    assert spark.read.parquet(path).count() == 6


def test_attribute_list_round_trip(spark):
    found = spark.createDataFrame([("Вес, г", 5, 1), ("Длина", 3, 0)], "attribute string, cnt bigint, slot int")
    path = run_dir(spark, "test_attribute_list")
    files.write_attribute_list(found, path)
    back = files.read_attribute_list(spark, path).orderBy("slot").collect()
    assert [(r["attribute"], r["cnt"], r["slot"]) for r in back] == [("Длина", 3, 0), ("Вес, г", 5, 1)]


def test_vectors_are_stored_without_a_dictionary(spark, tmp_path):
    import pyarrow.parquet as pq
    rows = [(i, "a", [0.5 * i, 1.0], [[1.0], [i / 3]]) for i in range(50)]
    table = spark.createDataFrame(rows, "id long, name string, vec array<float>, images array<array<double>>").coalesce(1)
    writers = {"whole": files.write_parquet, "added": files.append_parquet,
               "parts": lambda df, path: files.write_partitions(df, path, ["name"])}
    for name, write in writers.items():
        write(table, f"{tmp_path}/{name}")
        (part,) = (tmp_path / name).rglob("*.parquet")
        group = pq.ParquetFile(part).metadata.row_group(0)
        columns = [group.column(i) for i in range(group.num_columns)]
        vectors = [c for c in columns if c.path_in_schema.startswith(("vec", "images"))]
        assert len(vectors) == 2 and not any(c.has_dictionary_page for c in vectors)
        assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/{name}").select(*table.columns).collect())) == rows
