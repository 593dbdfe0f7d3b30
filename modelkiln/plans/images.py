"""Jobs that build the class mapping, index and tensors for a labelled image folder."""

from pyspark.sql import DataFrame, SparkSession

from modelkiln.frames import materialize
from modelkiln.models.pixels import SIDE
from modelkiln.operators import images as ops
from modelkiln.sources.documents import read_document, write_document
from modelkiln.sources.files import read_files
from modelkiln.sources.images import (
    FOLDER,
    MAX_MAPPED_CLASSES,
    class_names,
    image_classes,
    read_image_folder,
)
from modelkiln.sources.published import publish

# Each row holds up to half a megabyte of already packed floats. Small Parquet pages and row groups
# keep the write and read buffers small.
WIDE_ROW_WRITE_OPTIONS = {
    "compression": "snappy",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def read_class_mapping(spark: SparkSession, path: str) -> dict[int, str]:
    """Read a JSON mapping of class index to class name, converting the keys to integers."""
    return {
        int(class_idx): name for class_idx, name in read_document(spark, path).items()
    }


def map_classes(
    spark: SparkSession,
    files: str,
    output: str,
    folder: str = FOLDER,
    max_classes: int = MAX_MAPPED_CLASSES,
) -> DataFrame:
    """Number and count the classes of an image folder, and write ``output/class_mapping.json``.

    The mapping is a single document, so more than ``max_classes`` are refused.
    """
    classes_df = materialize(image_classes(read_files(spark, files, folder)))
    class_mapping = class_names(classes_df, max_classes)
    path = f"{output}/class_mapping.json"
    write_document(spark, path, class_mapping)
    if read_class_mapping(spark, path) != class_mapping:
        raise OSError(f"{path} does not read back as it was written")
    return classes_df


def index_images(spark: SparkSession, files: str, folder: str = FOLDER) -> DataFrame:
    """List every image in a folder with its class, its size and whether it is readable."""
    return ops.with_sizes(read_image_folder(spark, files, folder).balanced())


def prepare_images(
    spark: SparkSession,
    files: str,
    output: str,
    preparation: str = "resize",
    side: int = SIDE,
    seed: int = 42,
    folder: str = FOLDER,
) -> DataFrame:
    """Publish every image as a normalised tensor, with its path and class, to ``output/tensors``.

    ``preparation`` is ``resize``, ``center_crop`` for evaluation, or ``augment`` for training.
    Tensors are stored packed; use ``operators.images.unpacked`` when reading the files.
    """
    images_df = read_image_folder(spark, files, folder).balanced()
    tensors_df = ops.with_tensors(images_df, preparation, side, seed)
    return ops.unpacked(
        publish(tensors_df, f"{output}/tensors", options=WIDE_ROW_WRITE_OPTIONS).read()
    )
