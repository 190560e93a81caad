import os
import sys
from contextlib import nullcontext
from types import SimpleNamespace
from unittest.mock import MagicMock

import numpy as np
import pytest

from tastesync.encoders import queries, sql
from tastesync.encoders.base import ModelEncoder
from tastesync.encoders.packing import Budgets
from tastesync.encoders.pretrained import PretrainedModel
from tests.support.compare import assert_matches_sql, assert_rows, parametrize_by_job
from tests.support.doubles import LengthModel
from tests.support.tables import embedding, ppm, write_tables


@parametrize_by_job(
    (queries.embed_text, sql.QUERY_TEXT_EMBEDDINGS),
    (queries.embed_images, sql.IMAGE_EMBEDDINGS),
)
def test_matches_sql(spark, any_dir, job, sql):
    assert_matches_sql(job(spark, any_dir), sql, any_dir)


def test_token_means_match_hand_computed_values(spark, tmp_path):
    expected = [
        ("BÉRET béret, béret new", 4, embedding(77)),
        ("new " * 76 + "béret béret", 78, embedding(2)),
        (" ", 0, embedding()),
    ]
    data_dir = write_tables(
        tmp_path,
        search_queries=[dict(text=text) for text, _, _ in expected],
        image_files=[
            dict(url="u", status=200, content=ppm(2, 1, bytes([200, 10, 64, 0, 0, 63])))
        ],
        encoder_weights=[
            dict(token="béret", weights=embedding(154)),
            dict(token="rgb 3 0 1", weights=embedding(0, 6)),
        ],
    )
    assert_rows(queries.embed_text(spark, data_dir), expected)
    assert_rows(queries.embed_images(spark, data_dir), [("u", 2, 1, embedding(0, 3))])


def test_custom_model_receives_full_texts_regardless_of_batching(spark, awkward_dir):
    rows = queries.embed_text(
        spark, awkward_dir, ModelEncoder(LengthModel, Budgets(8))
    ).collect()
    assert len(rows) == 9
    assert all(row.embedding == embedding(len(row.text)) for row in rows)


def test_model_is_loaded_once_per_worker_across_calls(spark, tmp_path):
    def load_model():
        (tmp_path / str(os.getpid())).touch(exist_ok=False)
        return LengthModel()

    encoder = ModelEncoder(load_model)
    df = spark.range(24, numPartitions=24).selectExpr(
        "string(id) text", "binary('x') content"
    )
    for embed in (encoder.embed_texts, encoder.embed_images) * 2:
        assert len(embed(df).collect()) == 24


@pytest.fixture
def mock_transformers(monkeypatch):
    """Mock the optional dependencies. This tests the wiring only, not real model behavior."""

    def open_image(file):
        if file.read() != b"good":
            raise OSError("cannot identify image file")
        return MagicMock()

    transformers = MagicMock()
    pil_image = SimpleNamespace(open=open_image)
    torch = MagicMock(inference_mode=nullcontext)
    modules = {"PIL": SimpleNamespace(Image=pil_image), "PIL.Image": pil_image}
    for name, module in (
        modules | {"torch": torch, "transformers": transformers}
    ).items():
        monkeypatch.setitem(sys.modules, name, module)
    return transformers


def test_pretrained_model_returns_nan_rows_for_undecodable_images(mock_transformers):
    mock_model = mock_transformers.AutoModel.from_pretrained.return_value.to().eval()
    mock_model.get_image_features().float().cpu().numpy.return_value = np.array(
        [[1.0, 2.0]]
    )
    model = PretrainedModel("/models/clip", trust_remote_code=False)
    embeddings = model.encode_images([b"damaged", b"good"])
    np.testing.assert_array_equal(embeddings, [[np.nan, np.nan], [1, 2]])
    assert np.isnan(model.encode_images([b"damaged"])).all()


def test_pretrained_model_import_error_names_required_extra(monkeypatch):
    monkeypatch.setitem(sys.modules, "transformers", None)
    with pytest.raises(ImportError, match=r"tastesync\[pretrained\]"):
        PretrainedModel("/models/clip", trust_remote_code=False)
