"""Build dataset splits with numbered mini-batches from an image folder or a vector file."""

import logging
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkiln.frames import stage
from modelkiln.functions.numbers import draw
from modelkiln.operators.datasets import dataset_rows
from modelkiln.operators.images import unpacked, with_tensors
from modelkiln.operators.ordering import with_position
from modelkiln.operators.splits import three_way_split
from modelkiln.plans.images import WIDE_ROW_WRITE_OPTIONS
from modelkiln.sources.datasets import FORMATS, parse_files
from modelkiln.sources.documents import write_document
from modelkiln.sources.files import read_files
from modelkiln.sources.images import (
    MAX_MAPPED_CLASSES,
    ImageFolder,
    class_names,
    read_image_folder,
)
from modelkiln.sources.published import publish, publish_partitions

logger = logging.getLogger(__name__)

# Takes a DataFrame and its key columns, and adds the split, position and batch columns.
_BatchingFn = Callable[[DataFrame, list[str]], DataFrame]


def _union_splits(split_dfs: Mapping[str, DataFrame]) -> DataFrame:
    tagged_dfs = [
        df.withColumn("split", F.lit(split)) for split, df in split_dfs.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def _read_file_rows(spark: SparkSession, files: str, path: str) -> DataFrame:
    files_df = read_files(spark, files, path.rpartition("/")[0])
    same_prefix_df = files_df.filter(F.col("path").startswith(path.rpartition(".")[0]))
    parsed_df = stage(parse_files(same_prefix_df).filter(F.col("path") == path))
    parse_result = parsed_df.select("reason").first()
    if parse_result is None:
        raise FileNotFoundError(f"There is no file {path} in {files}")
    if parse_result.reason:
        raise ValueError(f"Cannot read {path}: {parse_result.reason}")
    return dataset_rows(parsed_df)


def _publish_vectors(
    spark: SparkSession,
    files: str,
    paths: Mapping[str, str],
    output: str,
    assign_batches: _BatchingFn,
    transform: Callable | None,
) -> DataFrame:
    df = _union_splits(
        {split: _read_file_rows(spark, files, path) for split, path in paths.items()}
    )
    df = assign_batches(df, ["path", "row_no"])
    if transform:
        df = df.withColumn("features", transform(df["features"]))
    return publish(df, f"{output}/splits", partition_by=["split"]).read()


def _publish_images(
    spark: SparkSession,
    files: str,
    paths: Mapping[str, str],
    output: str,
    assign_batches: _BatchingFn,
    transform: Callable | None,
    max_classes: int,
) -> DataFrame:
    folders = {
        split: read_image_folder(spark, files, path) for split, path in paths.items()
    }
    if missing_paths := [
        paths[split] for split, folder in folders.items() if folder.classes.isEmpty()
    ]:
        raise FileNotFoundError(
            f"There are no class folders under {missing_paths} in {files}"
        )
    classes_df = folders["train"].classes
    write_document(
        spark, f"{output}/class_mapping.json", class_names(classes_df, max_classes)
    )

    # Sort only the paths, then join the image data back in before decoding.
    images_df = _union_splits(
        {split: folder.images.drop("class_idx") for split, folder in folders.items()}
    )
    assignments_df = assign_batches(images_df.select("path", "split"), ["path"])
    batched_df = stage(
        images_df.drop("split")
        .join(classes_df.select("class_name", "class_idx"), "class_name", "left")
        .join(assignments_df, "path")
    )

    def build_tensors(split: str, n_images: int) -> DataFrame:
        split_folder = ImageFolder(
            classes_df, batched_df.filter(F.col("split") == split), n_images
        )
        return with_tensors(split_folder.balanced(), transform=transform)

    split_counts = {"train": 0, **dict(batched_df.groupBy("split").count().collect())}
    split_dfs = {
        split: build_tensors(split, n_images)
        for split, n_images in split_counts.items()
    }
    published_df = publish_partitions(
        split_dfs, f"{output}/splits", "split", WIDE_ROW_WRITE_OPTIONS
    ).read()
    publish(
        published_df.filter("NOT decode_ok").select("path"),
        f"{output}/unreadable",
        "json",
    )
    return unpacked(published_df)


def build_loader(
    spark: SparkSession,
    files: str,
    train: str,
    output: str,
    val: str | None = None,
    test: str | None = None,
    batch_size: int = 32,
    val_size: float = 0.2,
    test_size: float = 0.1,
    seed: int = 42,
    transform: Callable | None = None,
    max_classes: int = MAX_MAPPED_CLASSES,
) -> DataFrame:
    """Publish a dataset to ``output/splits`` with ``position`` and ``batch`` columns.

    ``train``, ``val`` and ``test`` are paths in the ``files`` store: top-level image folders, or
    dataset files including their extensions. Unless both ``val`` and ``test`` are given, all three
    splits are derived from ``train``. Only the training rows are shuffled.

    Images are converted to tensors, applying ``transform`` to the pixels if given. Class indices
    come from ``train`` and are written to ``output/class_mapping.json``; classes missing from
    ``train`` get a null index. Unreadable images are kept as zero tensors and listed in
    ``output/unreadable``. For dataset files, ``transform`` is applied to the ``features`` column.
    """
    paths = (
        {"train": train, "val": val, "test": test} if val and test else {"train": train}
    )
    if len(set(paths.values())) < len(paths):
        raise ValueError(f"Each split needs a path of its own, not {paths}")
    if len(paths) == 1 and (val or test):
        logger.warning(
            "Ignoring %s, since val and test are not both given", val or test
        )

    def assign_batches(df: DataFrame, key_cols: list[str]) -> DataFrame:
        if len(paths) == 1:
            df = three_way_split(df, key_cols, val_size, test_size, seed)
        sort_key = F.when(
            F.col("split") == "train", draw(seed, F.lit("shuffle"), *key_cols)
        )
        ordered_df = with_position(
            df.withColumn("_turn", sort_key), ["_turn", *key_cols], ["split"]
        )
        return ordered_df.drop("_turn").withColumn(
            "batch", F.expr(f"position DIV {batch_size:d}")
        )

    if train.rpartition(".")[2] in FORMATS:
        return _publish_vectors(spark, files, paths, output, assign_batches, transform)
    return _publish_images(
        spark, files, paths, output, assign_batches, transform, max_classes
    )
