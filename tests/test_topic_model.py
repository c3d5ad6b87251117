"""The inference of many documents at a time against one document at a time."""

import tracemalloc

import numpy as np
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import functions as F

from branchlens.operators import topic_model as M


def test_many_documents_settle_like_single_ones():
    chance = np.random.RandomState(1)
    topics = M.expected_topics(chance.gamma(1, 1, (4, 12)) + 0.25)
    counts = chance.poisson(0.7, (3000, 12)).astype("f4")
    counts[1::2] = counts[::2]  # every text twice, at different places
    found = np.zeros((3000, 4))
    slices = [(np.arange(i, i + 250), counts[i:i + 250]) for i in range(0, 3000, 250)]
    for rows, shares, _, _ in M.settle(slices, topics, 0.25, M.row_product):
        found[rows] = shares
    assert (found[1::2] == found[::2]).all()
    assert np.allclose(found.sum(1), counts.sum(1) + 1, atol=1e-2)
    for i in (0, 1234, 2998):
        shares = np.ones(4)
        for _ in range(2000):
            theta = M.exp_digamma(shares)
            shares = 0.25 + theta * ((counts[i] / (theta @ topics)) @ topics.T)
        assert np.allclose(found[i], shares, atol=0.1)


def test_exp_digamma():
    # digamma(1) = -gamma, digamma(1/2) = -gamma - 2 ln 2
    assert np.allclose(M.exp_digamma(np.array([1.0, 0.5])), np.exp(-0.5772156649 - np.array([0, 2 * np.log(2)])), rtol=1e-5)


def test_inference_works_in_place():
    chance = np.random.RandomState(1)
    topics = M.expected_topics(chance.gamma(1, 1, (4, 2000)) + 0.25)
    counts = chance.poisson(0.01, (1024, 2000)).astype("f4")
    slices = [(np.arange(i, i + 256), counts[i:i + 256]) for i in range(0, 1024, 256)]
    tracemalloc.start()
    settled = sum(len(rows) for rows, *_ in M.settle(slices, topics, 0.25))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert settled == 1024
    assert most < 4 * counts.nbytes


def test_a_fit_reads_its_documents_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("array<string>")
    def counted(number):
        read.add(1)
        return ["good", "bank"][: number % 3]

    terms = spark.range(40).select(counted("id").alias("terms"))
    vectors = CountVectorizerModel.from_vocabulary(["bank", "good", "slow"], inputCol="terms", outputCol="features").transform(terms)
    model = M.fit(vectors, 2, 3, 42)
    assert model.weights.shape == (2, 3)
    assert read.value == 40
