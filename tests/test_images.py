"""Tests for image resizing, augmentation and resumable preprocessing against reference implementations."""

from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfmark.functions import pixels
from shelfmark.operators.pictures import PreprocessingConfig
from shelfmark.plans import datasets, images
from shelfmark.sources.datasets import Dataset
from shelfmark.sources.pictures import write_pictures
from shelfmark.sources.storage import Output
from tests.support import plain
from tests.support.compare import assert_rows, index_by_key, records
from tests.support.tables import (
    list_commits,
    snapshot_files,
    load,
    write_tables,
    read_output_table,
)


def load_images(folder, channels=(3,)):
    return {
        row["file_name"]: plain.decode_image(row, channels)
        for row in load(folder, "product_images")
    }


def test_trim_also_removes_one_pixel_of_content_per_side():
    image = np.full((10, 12, 3), 255, np.uint8)
    image[2:8, 3:9] = 0
    result = pixels.trim(image)
    assert (
        result.outcome,
        result.first_row,
        result.first_column,
        result.picture.shape,
    ) == ("trimmed", 3, 4, (4, 4, 3))
    assert pixels.trim(image[:4]).outcome == "untouched"
    assert pixels.trim(image[:, :5]).outcome == "empty"


def test_prepared_images_and_summaries_match_reference(spark, awkward_dir, output_dir):
    summaries = index_by_key(
        images.prepare_images(spark, awkward_dir, output_dir), "file_name"
    )
    stored = index_by_key(read_output_table(output_dir, "images"), "file_name")
    assert {row["outcome"] for row in stored.values()} == {"ok", "empty", "unusable"}
    failures = [
        (name, row["outcome"]) for name, row in stored.items() if row["outcome"] != "ok"
    ]
    assert_rows(read_output_table(output_dir, "failed"), failures)
    for name, image in load_images(awkward_dir).items():
        row = summaries.pop(name)
        if image is None or not plain.trimmed(image).size:
            assert list(row.values())[1:] == [
                "unusable" if image is None else "empty",
                *[None] * 6,
            ]
            assert (stored[name]["outcome"], stored[name]["pixels"]) == (
                row["outcome"],
                None,
            )
            continue
        result = plain.decode_image(stored[name])
        assert (
            np.abs(
                result
                - plain.resize_bicubic(plain.pad_to_square(plain.trimmed(image)), 224)
            ).max()
            <= 2
        )
        means = [pytest.approx(mean) for mean in result.mean(axis=(0, 1))]
        assert list(row.values())[1:] == [
            "ok",
            224,
            224,
            *means,
            result[..., 0].diagonal().tolist(),
        ]
    assert not summaries


def test_stretched_grayscale_images_match_reference(spark, awkward_dir, output_dir):
    summaries = index_by_key(
        images.stretch_gray_images(spark, awkward_dir, output_dir), "file_name"
    )
    stored = index_by_key(read_output_table(output_dir, "images"), "file_name")
    trimmed = {
        name: plain.trimmed(image)
        for name, image in load_images(awkward_dir).items()
        if image is not None
    }
    assert (
        summaries.keys()
        == stored.keys()
        == {name for name, image in trimmed.items() if image.size}
    )
    for name, row in summaries.items():
        result = plain.decode_image(stored[name], (1,))[..., 0]
        assert (
            np.abs(
                result
                - (
                    plain.resize_bicubic(trimmed[name], 224) @ (19595, 38470, 7471)
                    + 32768
                )
                // 65536
            ).max()
            <= 2
        )
        assert list(row.values())[1:] == [
            224,
            224,
            1,
            pytest.approx(result.mean()),
            result.diagonal().tolist(),
        ]


@pytest.mark.parametrize("shape", [(1, 1), (5, 9), (500, 300)])
def test_resize_and_augmentation_preserve_solid_colour(shape):
    image = np.full((*shape, 3), (0, 131, 255), np.uint8)
    assert (PreprocessingConfig(keep_ratio=False).resize(image) == (0, 131, 255)).all()
    assert (
        pixels.vary(
            image[None], pixels.AugmentationParams(True, False, 0.13, 0.3, -0.2)
        )
        == (0, 131, 255)
    ).all()


def test_model_input_tensors_match_reference(spark, awkward_dir):
    summaries = index_by_key(
        images.model_input_tensors(spark, awkward_dir), "file_name"
    )
    tensor_table = images.model_input_tensors(
        spark, awkward_dir, keep_values=True
    ).toArrow()
    valid_images = {
        name: image
        for name, image in load_images(awkward_dir, (1, 3, 4)).items()
        if image is not None
    }
    assert summaries.keys() == valid_images.keys()
    for name, image in valid_images.items():
        rgb = np.broadcast_to(image[..., :3], (*image.shape[:2], 3))
        tensor = plain.resize_bilinear(rgb, 224) / 255
        *means, diagonal = list(summaries[name].values())[1:]
        assert means == pytest.approx(tensor.mean(axis=(0, 1)), abs=1e-9)
        assert diagonal == pytest.approx(tensor[..., 0].diagonal(), abs=1e-9)
        assert 0 <= min(*means, *diagonal) and max(*means, *diagonal) <= 1
        values = tensor_table["tensor"][
            tensor_table["file_name"].index(name).as_py()
        ].values.to_numpy()
        assert np.allclose(values, tensor.ravel(), rtol=0, atol=1e-6)


def test_positive_rotation_is_counterclockwise_and_positive_shift_moves_right():
    image = np.arange(48, dtype=np.uint8).reshape(4, 4, 3)
    rotated = pixels.vary(
        image[None], pixels.AugmentationParams(False, False, 0.25, 0, 0)
    )[0]
    shifted = pixels.vary(
        image[None], pixels.AugmentationParams(False, False, 0, 0.25, 0)
    )[0]
    assert np.array_equal(np.rint(rotated), np.rot90(image))
    assert np.array_equal(shifted, image[:, [0, 0, 1, 2]])


def test_augmented_images_match_their_sampled_params(spark, awkward_dir):
    valid_images = {
        name: image
        for name, image in load_images(awkward_dir).items()
        if image is not None
    }
    rows = records(images.augment_images(spark, awkward_dir))
    assert sorted((row["file_name"], row["epoch"]) for row in rows) == sorted(
        product(valid_images, (1, 2))
    )
    for row in rows:
        result = plain.decode_image({**row, "channels": 3})
        assert (
            np.abs(
                result - plain.augment_image(valid_images[row["file_name"]], row)
            ).max()
            <= 0.501
        )


def test_augmentation_params_are_uniform_independent_and_invariant_to_row_order(
    spark, tmp_path
):
    rows = [
        {
            "file_name": f"{i}.jpg",
            "height": 1,
            "width": 1,
            "channels": 3,
            "pixels": b"abc",
        }
        for i in range(15_000)
    ]

    def sample_params(name, image_rows, seed=1):
        augmented_df = images.augment_images(
            spark, write_tables(tmp_path / name, product_images=image_rows), seed=seed
        )
        return np.array(
            augmented_df.orderBy("file_name", "epoch")
            .select(*pixels.AugmentationParams._fields)
            .collect(),
            float,
        )

    params = sample_params("a", rows)
    assert np.array_equal(
        params, sample_params("b", rows[::-1])
    ) and not np.array_equal(params, sample_params("c", rows, seed=2))
    assert params.mean(axis=0) == pytest.approx([0.5, 0.5, 0, 0.05, 0.05], abs=0.01)
    assert params.min(axis=0) == pytest.approx([0, 0, -0.2, -0.2, -0.2], abs=0.0005)
    assert params.max(axis=0) == pytest.approx([1, 1, 0.2, 0.3, 0.3], abs=0.0005)
    assert np.abs(np.corrcoef(params.reshape(-1, 10).T) - np.eye(10)).max() < 0.032


def test_resumed_preprocessing_matches_single_run_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    dataset = Dataset.open(spark, awkward_dir)
    config = PreprocessingConfig(8, 8)
    resumed = Output(spark, str(tmp_path / "resumed"))
    single_run = Output(spark, str(tmp_path / "unbroken"))
    codes = dataset.categories.codes
    images.prepare_missing_images(dataset, single_run, 1, codes, config)
    images.prepare_missing_images(dataset, resumed, 1, codes[:13], config)
    first_rows = read_output_table(resumed.folder, "images")
    first_snapshot = snapshot_files(resumed.folder)
    images.prepare_missing_images(dataset, resumed, 2, codes, config)
    second_snapshot = snapshot_files(resumed.folder)
    images.prepare_missing_images(dataset, resumed, 3, codes, config)

    assert first_snapshot.items() < second_snapshot.items()
    assert (
        snapshot_files(resumed.folder) == second_snapshot
        and len(list_commits(resumed.folder)) == 2
    )
    combined = [
        {**row, "written_in_run": 1}
        for row in first_rows + read_output_table(resumed.folder, "images")
    ]
    assert index_by_key(combined, "file_name") == index_by_key(
        read_output_table(single_run.folder, "images"), "file_name"
    )


@pytest.fixture
def in_three_files(tmp_path):
    """Create six listings with images split across three Parquet files. The first image is deliberately truncated."""
    folder = tmp_path / "two words"
    listings = [
        {"row_id": i, "productid": i, "imageid": 1, "prdtypecode": 10} for i in range(6)
    ]
    write_tables(folder, product_features=listings, product_targets=listings)
    (folder / "product_images.parquet").mkdir()
    for part in range(3):
        write_part(folder, part, broken=part == 0)
    return folder


def write_part(folder, part, broken=False):
    side_lengths = pa.array([4, 4], pa.int32())
    columns = {
        "file_name": [f"image_1_product_{2 * part + i}.jpg" for i in range(2)],
        "height": side_lengths,
        "width": side_lengths,
        "channels": pa.array([3, 3], pa.int32()),
        "pixels": [bytes(5 if broken else 48), bytes(48)],
        "backbone": pa.nulls(2, pa.list_(pa.float32())),
    }
    pq.write_table(
        pa.table(columns), folder / "product_images.parquet" / f"part-{part}.parquet"
    )


def prepare_run(spark, folder, output_dir, run_id):
    output = Output(spark, output_dir)
    images.prepare_missing_images(
        Dataset.open(spark, str(folder)),
        output,
        run_id,
        [10],
        PreprocessingConfig(8, 8),
        chunk_bytes=1,
    )
    processed_df = output.read_all(
        "images", "file_name string, written_in_run int, outcome string"
    ).filter("outcome = 'ok'")
    return [row.written_in_run for row in processed_df.orderBy("file_name").collect()]


def test_failed_run_preserves_committed_chunks(
    spark, in_three_files, output_dir, monkeypatch
):
    original_write = images.write_pictures

    def fail_on_third_chunk(*args, **kwargs):
        original_write(*args, **kwargs)
        if len(list_commits(output_dir)) == 2:
            raise OSError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(images, "write_pictures", fail_on_third_chunk)
        prepare_run(spark, in_three_files, output_dir, 1)
    before = snapshot_files(output_dir)
    assert prepare_run(spark, in_three_files, output_dir, 2) == [1, 1, 1, 2, 2]
    assert before.items() < snapshot_files(output_dir).items()


def test_resumed_preprocessing_matches_hand_computed_rows(spark, in_three_files):
    # Codes 10, 1940, 2060 and 60 have ordinals 0, 12, 13 and 26. Product 0's image is truncated, product 3 uses
    # the code of its first listing, product 4 has an unknown code and product 6 has no image.
    product_codes = [
        (0, 10),
        (1, 1940),
        (2, 2060),
        (3, 60),
        (3, 10),
        (4, 9999),
        (5, None),
        (5, 10),
        (6, 10),
    ]
    rows = [
        {"row_id": i, "productid": product_id, "imageid": 1, "prdtypecode": code}
        for i, (product_id, code) in enumerate(product_codes)
    ]
    folder = write_tables(in_three_files, product_features=rows, product_targets=rows)
    expected = {1: (1940, 1), 2: (2060, 2), 3: (60, 2), 5: (10, 1)}
    expected_rows = [
        (f"image_1_product_{product_id}.jpg", code, run_id, 1)
        for product_id, (code, run_id) in expected.items()
    ]
    assert_rows(images.resume_image_preparation(spark, folder), expected_rows)


def test_repaired_image_is_processed_on_next_run(spark, in_three_files, output_dir):
    assert prepare_run(spark, in_three_files, output_dir, 1) == [1] * 5
    write_part(in_three_files, 0)
    assert prepare_run(spark, in_three_files, output_dir, 2) == [2, *[1] * 5]
    before = snapshot_files(output_dir)
    prepare_run(spark, in_three_files, output_dir, 3)
    assert snapshot_files(output_dir) == before


def test_dataset_is_built_in_chunks(spark, in_three_files):
    summary_df = datasets.create_datasets(
        spark, str(in_three_files), preparation=PreprocessingConfig(8, 8), chunk_bytes=1
    )
    assert_rows(summary_df, [(10, 6, 4, 2, 5, 1, 0)])


def test_partitioned_image_write_avoids_sort(spark, output_dir):
    # The pixel data is synthetic. A low spill threshold forces any sort to spill, which makes it detectable.
    df = spark.range(540, numPartitions=1).selectExpr(
        "id % 27 AS code", "binary(repeat(string(id), 99)) AS pixels"
    )
    context = spark.sparkContext._jsc.sc()
    spill_listener = spark._jvm.org.apache.spark.SpillListener()
    conf = context.env().conf()
    threshold_key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    context.addSparkListener(spill_listener)
    conf.set(threshold_key, "50")
    try:
        write_pictures([df], output_dir, by=["code"])
        context.listenerBus().waitUntilEmpty()
        assert spill_listener.numSpilledStages() == 0
    finally:
        conf.remove(threshold_key)
        context.removeSparkListener(spill_listener)
    assert sorted(
        spark.read.parquet(f"{output_dir}/images").select(df.columns).collect()
    ) == sorted(df.collect())
