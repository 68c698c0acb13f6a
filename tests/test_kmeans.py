"""Tests that sparse k-means finds the same centroids as MLlib, at a cost that scales with the non-zero entries."""

from random import Random

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer

from tablecensus.operators.kmeans import fit_centres, nearest_centre
from tablecensus.plans.learning.jobs import table_subject_areas
from tests.support import make_text_catalog_rows

WIDTH = 512


@pytest.mark.parametrize(
    ("seed", "partitions", "kinds"), [(1, 1, 600), (42, 5, 600), (7, 2, 4)]
)
def test_clusters_match_mllib_for_same_seed(spark, seed, partitions, kinds):
    rng = Random(seed)
    documents = [
        [f"w{int(rng.expovariate(0.02))}" for _ in range(rng.randrange(6, 20))]
        for _ in range(kinds)
    ]
    words_df = spark.createDataFrame(
        [(i, documents[i % kinds]) for i in range(900)], "no int, words array<string>"
    )
    counts_df = HashingTF(
        numFeatures=WIDTH, inputCol="words", outputCol="counts"
    ).transform(words_df)
    features_df = Normalizer(inputCol="counts", outputCol="features").transform(
        counts_df
    )
    features_df = features_df.repartition(partitions, "no").sortWithinPartitions("no")
    model = KMeans(k=20, seed=seed, maxIter=4).fit(features_df)
    centroids = fit_centres(features_df, "features", WIDTH, 20, seed, 4)
    np.testing.assert_allclose(centroids, model.clusterCenters(), atol=1e-12)
    predictions = (
        model.transform(features_df)
        .select("prediction", nearest_centre(spark, centroids, "features"))
        .collect()
    )
    assert len(predictions) == 900 and all(
        expected == actual for expected, actual in predictions
    )


def test_subject_areas_do_not_compare_dense_candidates(spark, make_folder, monkeypatch):
    monkeypatch.setattr(
        KMeans,
        "fit",
        lambda *_: pytest.fail("KMeans compares its candidates in every dimension"),
    )
    catalog = [
        row
        for i in range(3)
        for name in ("invoices", "patients")
        for row in make_text_catalog_rows(f"db{i}", name, ["id"])
    ]
    areas = table_subject_areas(spark, make_folder(catalog_columns=catalog)).collect()
    assert (
        sorted((row.area_words, row.area_size) for row in areas)
        == [("invoice", 3)] * 3 + [("patient", 3)] * 3
    )
