import json
import struct
import zlib

import numpy as np
import pytest

from modelkiln.functions.packing import pack_tensor, unpack_tensor
from modelkiln.plans.images import (
    index_images,
    map_classes,
    prepare_images,
    read_class_mapping,
)
from modelkiln.queries import images
from tests import plain_pictures as plain
from tests.support import (
    add_file,
    assert_rows_equal,
    assert_tables_equal,
    to_records,
    stored_files,
)


def random_pixels(*shape: int, depth: int = 8) -> np.ndarray:
    return np.random.default_rng(shape).integers(0, 2**depth, shape)


def write_file_tree(root_dir, files: dict[str, bytes]) -> str:
    for path, content in files.items():
        (root_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (root_dir / path).write_bytes(content)
    return str(root_dir)


@pytest.fixture(scope="module")
def odd_images(spark, tmp_path_factory):
    """Create a store of synthetic edge-case images, some intentionally corrupted."""
    rgb_png = plain.png(random_pixels(17, 23, 3))
    grey_png = plain.png(random_pixels(301, 250, 1))
    jpeg = plain.transcode(spark, rgb_png, "jpeg")
    files = {
        "images/b/colour.JPG": rgb_png,
        "images/b/copy.png": rgb_png,
        "images/b/alpha.png": plain.png(random_pixels(9, 5, 4)),
        "images/b/dot.png": plain.png(random_pixels(1, 1, 3)),
        "images/é x/grey.jpeg": grey_png,
        "images/é x/photo.png": jpeg,
        "images/é x/same photo.jpg": jpeg,
        "images/é x/grey photo.jpg": plain.transcode(spark, grey_png, "jpeg"),
        "images/Z/cut.jpg": jpeg[:-40],
        "images/Z/false.jpg": b"\xff\xd8\xff\xe0 no picture \xff\xd9",
        "images/Z/cut.png": rgb_png[:-40],
        "images/Z/bitmap.png": plain.transcode(spark, rgb_png, "bmp"),
        "images/Z/empty.png": b"",
        "images/Z/other.gif": rgb_png,
        "images/a/deep/hidden.png": rgb_png,
        "images/loose.png": rgb_png,
    }
    data_dir = tmp_path_factory.mktemp("odd-images")
    add_file(data_dir, "stored_files", files.items())
    return str(data_dir)


@pytest.fixture(scope="module", params=["small", "odd_images"])
def store(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def pictures(spark, store, tmp_path_factory):
    return plain.decode_all(
        spark, stored_files(store, "images"), tmp_path_factory.mktemp("files")
    )


@pytest.fixture(scope="module")
def classes(store):
    return sorted(
        {p.split("/")[1] for p in stored_files(store, "images") if p.count("/") > 1}
    )


def test_classes_are_indexed_counted_and_saved(
    spark, store, classes, pictures, tmp_path
):
    classes_df = map_classes(spark, f"{store}/stored_files.parquet", str(tmp_path))
    counts = [
        sum(path.startswith(f"images/{name}/") for path in pictures) for name in classes
    ]
    assert_rows_equal(classes_df, zip(classes, range(len(classes)), counts))
    mapping_path = tmp_path / "class_mapping.json"
    assert json.loads(mapping_path.read_text())["0"] == classes[0]
    assert read_class_mapping(spark, str(mapping_path)) == dict(enumerate(classes))


def test_index_includes_all_images(spark, store, classes, pictures):
    expected = []
    for path, pixels in pictures.items():
        class_name = path.split("/")[1]
        metadata = (
            (False, None, None) if pixels is None else (True, *pixels.shape[1::-1])
        )
        expected.append((path, class_name, classes.index(class_name), *metadata))
    assert_rows_equal(images.image_folder_index(spark, store), expected)


def test_directory_and_table_sources_produce_same_index(spark, odd_images, tmp_path):
    root_dir = write_file_tree(tmp_path, stored_files(odd_images, "images"))
    assert_tables_equal(
        index_images(spark, root_dir), images.image_folder_index(spark, odd_images)
    )


@pytest.mark.parametrize(
    ("query", "prepare"),
    [
        (images.image_tensors_resized, plain.resized),
        (images.image_tensors_center_crop, plain.center_cropped),
    ],
)
def test_tensor_summaries(spark, store, pictures, query, prepare):
    expected = []
    for path, pixels in pictures.items():
        tensor = prepare(pixels)
        means = [tensor[..., channel].mean() for channel in range(3)]
        expected.append((path, pixels is not None, means, tensor[56, 168].tolist()))
    assert_rows_equal(query(spark, store), expected)


def test_stores_full_tensors_with_class_indices(
    spark, store, classes, pictures, tmp_path
):
    rows = to_records(
        prepare_images(spark, f"{store}/stored_files.parquet", str(tmp_path))
    )
    assert len(rows) == len(pictures)
    for row in rows:
        tensor = (
            np.frombuffer(row["tensor"], "<f4").reshape(row["shape"]).transpose(1, 2, 0)
        )
        np.testing.assert_allclose(
            tensor, plain.resized(pictures[row["path"]]), atol=1e-6
        )
        assert classes[row["class_idx"]] == row["path"].split("/")[1]


def test_augmentation_is_reproducible_from_sampled_params(spark, store, pictures):
    rows, rerun_rows = (
        to_records(images.image_augment_train(spark, store).sort("path"))
        for _ in range(2)
    )
    assert rows == rerun_rows
    assert [row["path"] for row in rows] == sorted(pictures)
    luma_weights = np.array([0.299, 0.587, 0.114])
    for path, decode_ok, *sampled_params, means in (row.values() for row in rows):
        if pictures[path] is None:
            assert (decode_ok, set(sampled_params), means) == (False, {None}, [0, 0, 0])
            continue
        left, top, width, height, _, brightness, contrast, saturation = sampled_params
        pixels = plain.stretch(
            pictures[path][top : top + height, left : left + width], 224, 224
        )
        pixels = (pixels * brightness).clip(0, 255)
        pixels = (
            pixels * contrast + (pixels @ luma_weights).mean() * (1 - contrast)
        ).clip(0, 255)
        pixels = (
            pixels * saturation + pixels @ luma_weights[:, None] * (1 - saturation)
        ).clip(0, 255)
        assert means == pytest.approx(plain.normalize(pixels).mean((0, 1)))


@pytest.mark.parametrize("shape", [(3, 1, 1), (3, 2, 2), (3, 40, 40)])
def test_tensor_packing_round_trip_is_lossless(shape):
    random_bits = random_pixels(*shape, depth=32).astype("<u4").view("<f4")
    special_values = np.resize(
        np.array([np.nan, np.inf, -np.inf, -0.0, 1e-45, 3e38, 0], "<f4"), shape
    )
    smooth_values = np.sin(np.indices(shape).prod(0) / 300).astype("<f4")
    for tensor in (random_bits, special_values, smooth_values):
        assert unpack_tensor(pack_tensor(tensor), shape).tobytes() == tensor.tobytes()


def write_random_image_store(data_dir, n_images: int) -> str:
    files = [
        (f"images/a/{i}.png", plain.png(random_pixels(12 + i, 14, 3)))
        for i in range(n_images)
    ]
    return add_file(data_dir, "stored_files", files)


@pytest.mark.parametrize("preparation", ["augment", "center_crop", "resize"])
def test_stored_tensors_are_compressed(spark, tmp_path, preparation):
    output_dir = tmp_path / "prepared"
    rows = to_records(
        prepare_images(
            spark, write_random_image_store(tmp_path, 4), str(output_dir), preparation
        )
    )
    for row in rows:
        tensor = np.frombuffer(row["tensor"], "<f4").reshape(3, 224, 224)
        assert tensor[:, 56, 168].tolist() == np.float32(row["probe"]).tolist()
    bytes_on_disk = sum(file.stat().st_size for file in output_dir.rglob("*.parquet"))
    assert (
        len(rows) == 4 and bytes_on_disk < sum(len(row["tensor"]) for row in rows) / 4
    )
