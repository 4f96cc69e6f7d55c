"""Classify logger files as solar or weather by content, for files whose name does not identify the feed."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from sunledger.functions.sql import exprs
from sunledger.functions.text import NUMBER
from sunledger.operators.catalog import UNKNOWN_FEED
from sunledger.operators.columns import with_columns_no_pushdown
from sunledger.operators.loggers import HAS_TIMESTAMP, matching_fields_sql
from sunledger.operators.skew import skew_aware_join
from sunledger.workspace import checkpoint

# Value ranges that are characteristic of each sensor type.
VALUE_BANDS = {
    "like_noise": (-10, 3),
    "like_air": (3, 100),
    "like_longwave": (200, 500),
    "like_pressure": (600, 1100),
}
# One in this many labelled files is held out as a test set for measuring accuracy.
TEST_FILE_STEP = 5


def extract_content_features(lines_df: DataFrame) -> DataFrame:
    """Per file_id and feed, return the mean count of numeric values per timestamped line, overall and by band."""
    parsed_df = with_columns_no_pushdown(
        lines_df.where(HAS_TIMESTAMP),
        values=f"CAST({matching_fields_sql(NUMBER)} AS ARRAY<DOUBLE>)",
    )
    band_exprs = (
        f"avg(size(filter(values, value -> value >= {low} AND value < {high}))) AS {name}"
        for name, (low, high) in VALUE_BANDS.items()
    )
    return parsed_df.groupBy("file_id", "feed").agg(
        *exprs("avg(size(values)) AS numbers", *band_exprs)
    )


def classify_files(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Train a decision tree on catalogued files labelled by file name, then predict SD or MD for all files.

    ``role`` is train, test or predict. Features come only from a file's lines, never from its path.
    """
    features_df = extract_content_features(
        skew_aware_join(lines_df, files_df.select("file_id", "feed"), ["file_id"])
    )
    examples_df = checkpoint(
        features_df.selectExpr(
            "*",
            f"""CASE WHEN feed = '{UNKNOWN_FEED}' THEN 'predict'
                     WHEN file_id % {TEST_FILE_STEP} = 0 THEN 'test' ELSE 'train' END AS role""",
            "double(feed = 'SD') AS label",
        )
    )
    examples_df = VectorAssembler(
        inputCols=["numbers", *VALUE_BANDS], outputCol="features"
    ).transform(examples_df)
    train_df = examples_df.where("role = 'train'")
    output_cols = ("file_id", "feed", "role")
    if train_df.isEmpty():
        return examples_df.selectExpr(*output_cols, "string(NULL) AS predicted_feed")
    model = DecisionTreeClassifier(maxDepth=3, minInfoGain=0.01, seed=1).fit(train_df)
    return model.transform(examples_df).selectExpr(
        *output_cols, "IF(prediction = 1, 'SD', 'MD') AS predicted_feed"
    )
