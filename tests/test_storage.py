import glob
import os
import tempfile

from pyspark.sql import functions as F


def _files(folder):
    return {p: os.path.getmtime(p) for p in glob.glob(f"{folder}/**/*.parquet", recursive=True)}


def test_batch_catalog_reads_one_batch_with_its_listings(spark, small_catalog):
    from pairmatch.plans.split_jobs import write_training_split
    from pairmatch.sources.catalog import BatchCatalog, Catalog
    cat = Catalog(spark, small_catalog)
    out = tempfile.mkdtemp(prefix="split-")
    write_training_split(cat, out)
    sizes = [BatchCatalog(spark, out, b).pairs.count() for b in range(6)]
    assert sum(sizes) == cat.pairs.count()
    assert max(sizes[:5]) - min(sizes[:5]) <= 1
    batch = BatchCatalog(spark, out, 2)
    assert batch.pairs.columns == ["left_id", "right_id", "target"]
    ids = batch.pairs.select(F.explode(F.array("left_id", "right_id")).alias("item_id")).distinct()
    want = cat.attributes.join(ids, "item_id", "left_semi")
    assert batch.attributes.exceptAll(want).count() == 0
    assert want.exceptAll(batch.attributes).count() == 0
    plan = batch.attributes._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch" in plan
