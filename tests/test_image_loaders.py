import numpy as np

from modelkiln.plans.loaders import build_loader
from tests import plain_pictures as plain
from tests.support import add_file, published_folder
from tests.task_metrics import collect_stage_metrics


def test_writes_tensors_partitioned_by_split_without_sorting(spark, tmp_path):
    images = np.random.default_rng(0).integers(0, 256, (10, 12, 12, 3))
    files = [
        (f"images/a/{i}.png", plain.png(pixels)) for i, pixels in enumerate(images)
    ]
    store_path = add_file(tmp_path, "stored_files", files)
    output_dir = tmp_path / "loader"
    stages = collect_stage_metrics(
        spark, lambda: build_loader(spark, store_path, "images", str(output_dir))
    )
    write_stages = [stage for stage in stages if stage.outputBytes() > 100_000]
    assert write_stages and all(
        stage.peakExecutionMemory() == 0 for stage in write_stages
    )
    partition_dirs = published_folder(spark, output_dir / "splits").glob("split=*")
    row_counts = {
        path.name: spark.read.parquet(str(path)).count() for path in partition_dirs
    }
    assert row_counts == {"split=train": 7, "split=val": 2, "split=test": 1}
