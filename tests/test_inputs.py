import pytest
from pyspark.sql import functions as F

from tastesync.sources import schemas
from tastesync.sources.inputs import Inputs, MissingColumnError, Source
from tests.support.compare import assert_rows, to_sorted_rows


@pytest.mark.parametrize("kind", ["orc", "json", "csv"])
def test_non_parquet_formats_conform_to_declared_schema(
    spark, edge_dir, tmp_path, kind
):
    clicks_df = Inputs(spark, edge_dir)["click_out"]
    path = str(tmp_path / kind)
    clicks_df.select(*reversed(clicks_df.columns), F.lit(1).alias("extra")).write.save(
        path, kind, header=True
    )
    result_df = Source(path, kind).read(spark, schemas.INTERACTIONS)
    assert result_df.schema == schemas.INTERACTIONS
    assert_rows(result_df, to_sorted_rows(clicks_df))


def test_keep_extra_preserves_undeclared_columns(spark, edge_dir):
    Inputs(spark, edge_dir)["serving"].withColumn(
        "shop", F.lit(7)
    ).createOrReplaceTempView("wide")
    result_df = Source("wide", "table").read(spark, schemas.SERVING, keep_extra=True)
    assert_rows(result_df, [("u1", "d", "pd", 7)])


def test_missing_columns_raise_only_when_required(spark, edge_dir, tmp_path):
    vectors_df = Inputs(spark, edge_dir)["item_vectors"]
    incomplete_df = vectors_df.withColumn(
        "metadata", F.col("metadata").dropFields("listing_id")
    )
    incomplete_df.drop("embedding").write.parquet(
        str(tmp_path / "item_vectors.parquet")
    )
    inputs = Inputs(spark, str(tmp_path))
    with pytest.raises(
        MissingColumnError, match="lacks embedding, metadata.listing_id"
    ):
        inputs["item_vectors"]
    assert inputs.read("item_vectors", "id").count() == vectors_df.count()
