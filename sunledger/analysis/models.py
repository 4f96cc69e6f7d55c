"""Models trained on the readings: diffuse irradiance, long-wave plausibility and sky conditions."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.analysis.physics import COMPONENTS, DAYLIGHT_THRESHOLD, with_cos_zenith
from sunledger.functions import regression
from sunledger.functions.clock import HOUR_START
from sunledger.functions.sql import exprs, comma_join
from sunledger.operators.readings import MINUTE_KEY, STORED_SOURCES, merge_feeds
from sunledger.operators.rules import Limits, good_minutes
from sunledger.workspace import StagedTable, checkpoint

# Maximum plausible irradiance (W/m2). Larger inputs are clipped so outliers cannot dominate a fit.
IRRADIANCE_CEILING = 2500
# Deviation (W/m2) of a diffuse reading from the closure estimate at which its sample weight is halved.
CLOSURE_TOLERANCE = 50
# Every Nth UTC hour is held out as the test set for the diffuse model.
TEST_HOUR_STEP = 4

STEFAN_BOLTZMANN = 5.67e-8
ZERO_CELSIUS = 273.15
MIN_LONGWAVE_SAMPLES = 30

N_SKY_CLUSTERS = 4
MIN_SKY_MINUTES = 10
# K-means can converge to a poor local optimum, so the best of several initialisations is used.
KMEANS_SEEDS = (11, 23, 47, 89)
# Clip extreme values that no rule catches to this bound, or squared distances would overflow.
FEATURE_BOUND = 1e100


def estimate_diffuse(
    solar: DataFrame,
    sites: StagedTable,
    limits: Limits,
    max_irradiance: float = IRRADIANCE_CEILING,
) -> DataFrame:
    """Predict diffuse irradiance for daylight minutes that lack it (fill) or are held out (test).

    The linear model corrects the physical estimate, global minus projected direct. Minutes far
    from that estimate indicate failing sensors and are down-weighted in training. Features, labels
    and predictions are clipped to between 0 and ``max_irradiance``; out-of-range rows are not dropped.
    """

    def clip(irradiance: str) -> str:
        return f"least(greatest({irradiance}, 0D), {max_irradiance})"

    minutes = good_minutes(solar, limits, COMPONENTS).where(
        f"dir_avg IS NOT NULL AND glo_avg > {DAYLIGHT_THRESHOLD}"
    )
    samples = checkpoint(
        with_cos_zenith(minutes, sites).selectExpr(
            *MINUTE_KEY,
            f"""CASE WHEN dif_avg IS NULL THEN 'fill'
                     WHEN hour(ts) % {TEST_HOUR_STEP} = 0 THEN 'test' ELSE 'train' END AS role""",
            "dif_avg AS actual",
            f"{clip('glo_avg - dir_avg * mu')} AS closure",
            f"{clip('dir_avg * mu')} AS beam",
            "mu",
        )
    )
    samples = VectorAssembler(
        inputCols=["closure", "beam", "mu"], outputCol="features"
    ).transform(samples)
    label = clip("actual")
    training_df = samples.where("role = 'train'").selectExpr(
        "features",
        f"{label} AS label",
        f"1 / (1 + power(({label} - closure) / {CLOSURE_TOLERANCE}, 2)) AS weight",
    )
    scoring_df = samples.where("role != 'train'")
    output_columns = (*MINUTE_KEY, "role", "actual")
    if training_df.isEmpty():
        return scoring_df.selectExpr(*output_columns, "double(NULL) AS predicted")
    model = LinearRegression(solver="normal", regParam=1e-6, weightCol="weight").fit(
        training_df
    )
    return model.transform(scoring_df).selectExpr(
        *output_columns, f"{clip('prediction')} AS predicted"
    )


def longwave_regression(readings: DataFrame, limits: Limits) -> DataFrame:
    """Regress long-wave radiation on the air's black-body emission and humidity, per station."""
    measures = ["lw_calc_avg", "tp_sfc", "humid_sfc"]
    sources = {measure: STORED_SOURCES[measure] for measure in measures}
    samples = merge_feeds(limits.keep_good(readings, measures), sources).dropna(
        subset=measures
    )
    emission = f"{STEFAN_BOLTZMANN} * power(tp_sfc + {ZERO_CELSIUS}D, 4) AS emission"
    moments = (
        samples.selectExpr("*", emission)
        .groupBy("station")
        .agg(
            *exprs(
                *regression.regression_moments("lw_calc_avg", "emission", "humid_sfc")
            )
        )
    )
    return moments.where(f"n_samples >= {MIN_LONGWAVE_SAMPLES}").selectExpr(
        "station",
        "n_samples",
        f"{regression.INTERCEPT} AS intercept",
        f"{regression.U_COEF} AS emission_coef",
        f"{regression.V_COEF} AS humidity_coef",
        f"{regression.RMSE} AS rmse",
    )


def _fit_best_kmeans(features_df: DataFrame) -> KMeansModel:
    """Fit one k-means model per seed and return the one with the lowest training cost.

    The fits run concurrently because each is a long series of short Spark jobs.
    """

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=N_SKY_CLUSTERS, seed=seed, initSteps=4, tol=1e-3).fit(
            features_df
        )

    with ThreadPoolExecutor(len(KMEANS_SEEDS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(features_df.sparkSession)(fit), seed)
            for seed in KMEANS_SEEDS
        ]
    return min(
        (future.result() for future in futures),
        key=lambda model: model.summary.trainingCost,
    )


def cluster_sky_conditions(
    solar: DataFrame, limits: Limits, feature_bound: float = FEATURE_BOUND
) -> DataFrame:
    """Cluster all daylight hours by diffuse fraction and variability; cluster 0 is the clearest.

    Features are clipped to +/- ``feature_bound`` when computing distances but are returned unclipped.
    """
    features = ["diffuse_share", "variability"]
    measures = ["glo_avg", "dif_avg", "glo_std"]
    minutes = (
        good_minutes(solar, limits, measures)
        .where(f"glo_avg > {DAYLIGHT_THRESHOLD}")
        .dropna(subset=measures)
    )
    hourly = minutes.groupBy("station", *exprs(f"{HOUR_START} AS hour_start")).agg(
        *exprs(
            "sum(dif_avg) / sum(glo_avg) AS diffuse_share",
            "10 * sum(glo_std) / sum(glo_avg) AS variability",
            "count(*) AS n_minutes",
        )
    )
    hourly = checkpoint(
        hourly.where(f"n_minutes >= {MIN_SKY_MINUTES}").drop("n_minutes")
    )
    if hourly.isEmpty():
        return hourly.selectExpr("*", "int(NULL) AS cluster")

    clipped_features = (
        f"least(greatest({name}, -{feature_bound}), {feature_bound})"
        for name in features
    )
    features_df = hourly.withColumn(
        "features", array_to_vector(F.array(*exprs(*clipped_features)))
    )
    clustered = _fit_best_kmeans(features_df).transform(features_df)
    centroids = clustered.groupBy("prediction").avg(*features).collect()
    sorted_cluster_ids = comma_join(
        str(row.prediction) for row in sorted(centroids, key=lambda row: row[1:])
    )
    cluster_expr = (
        f"int(array_position(array({sorted_cluster_ids}), prediction)) - 1 AS cluster"
    )
    return clustered.selectExpr(*hourly.columns, cluster_expr)
