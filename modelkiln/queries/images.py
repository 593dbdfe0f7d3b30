"""Class mapping, indexing and the three preprocessing modes for the labelled image folder."""

from pyspark.sql import DataFrame, SparkSession

from modelkiln.models.pixels import Augmentation
from modelkiln.plans.images import index_images, map_classes, prepare_images
from modelkiln.plans.loaders import build_loader
from modelkiln.session import new_scratch_dir
from modelkiln.sources.images import FOLDER
from modelkiln.sources.tables import table_location

_FILES_TABLE = "stored_files"


def image_class_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class index and image count for each class folder."""
    return map_classes(
        spark, table_location(data_dir, _FILES_TABLE), new_scratch_dir(spark, "classes")
    )


def image_folder_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each image with its class, size and decode status."""
    return index_images(spark, table_location(data_dir, _FILES_TABLE))


def _preprocess_images(
    spark: SparkSession, data_dir: str, transform: str, *columns: str
) -> DataFrame:
    output_dir = new_scratch_dir(spark, "tensors")
    tensors_df = prepare_images(
        spark, table_location(data_dir, _FILES_TABLE), output_dir, transform
    )
    return tensors_df.select("path", "decode_ok", *columns)


def image_tensors_resized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize each image to 224x224, ignoring aspect ratio, and summarize the stored tensor."""
    return _preprocess_images(spark, data_dir, "resize", "channel_means", "probe")


def image_tensors_center_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Center-crop each image without distortion and summarize the stored tensor."""
    return _preprocess_images(spark, data_dir, "center_crop", "channel_means", "probe")


def image_augment_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augment each image and return its random crop, flip and colour jitter parameters."""
    return _preprocess_images(
        spark, data_dir, "augment", *Augmentation._fields, "channel_means"
    )


def build_image_loaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each image to a split and mini-batch, and summarize its stored tensor."""
    output_dir = new_scratch_dir(spark, "image-loaders")
    split_df = build_loader(
        spark, table_location(data_dir, _FILES_TABLE), FOLDER, output_dir
    )
    columns = [
        "path",
        "class_idx",
        "decode_ok",
        "split",
        "position",
        "batch",
        "channel_means",
    ]
    return split_df.select(columns)
