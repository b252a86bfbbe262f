"""Persist a vector index so that later jobs can search it without re-encoding the rows."""

import json
from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from chalkline.llm.binary_codes import Coder
from chalkline.llm.neighbours import SearchSettings, VectorIndex
from chalkline.sources import files
from chalkline.sources.store import StoredTable, table_exists


def save_index(index: VectorIndex, path: str) -> None:
    """Overwrite the index at ``path``. Rows and rotation are committed together, since the codes depend on the rotation."""
    spark = index.rows.sparkSession
    metadata = {
        "n_rows": index.n_rows,
        "coder": asdict(index.coder),
        "settings": asdict(index.settings),
    }

    def write(directory: str) -> None:
        index.rows.write.parquet(f"{directory}/rows")
        files.create_text_file(
            spark,
            f"{directory}/index.json",
            json.dumps(metadata, default=np.ndarray.tolist),
        )

    StoredTable(spark, path).replace_by(write)


def load_index(spark: SparkSession, path: str) -> VectorIndex:
    """Load the index last saved at ``path``. It returns the same search results as the original and may be empty."""
    if not table_exists(spark, path):
        raise FileNotFoundError(path)
    metadata = json.loads(files.read_text(spark, f"{path}/index.json"))
    coder_params = metadata["coder"]
    coder = Coder(
        coder_params["longest"],
        np.array(coder_params["centre"]),
        np.array(coder_params["rotation"]),
    )
    return VectorIndex(
        spark.read.parquet(f"{path}/rows"),
        metadata["n_rows"],
        coder,
        SearchSettings(**metadata["settings"]),
    )
