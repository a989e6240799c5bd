"""Reference implementations for the classifier: a stock MLlib pipeline and a NumPy solver for its objective."""

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF
from pyspark.sql import functions as F

from staylens.operators import text
from staylens.plans import text_sql
from tests.support import records, run_sql


def fit_reference_pipeline(reviews, iterations):
    stages = [
        text.build_tokenizer().setPattern(text.TOKEN_SEPARATOR_PATTERN),
        text.build_stop_word_remover(),
        text.build_term_hasher(),
        IDF(inputCol="term_counts", outputCol="features"),
        LogisticRegression(
            family="multinomial",
            regParam=0.001,
            elasticNetParam=0.8,
            maxIter=iterations,
        ),
    ]
    return Pipeline(stages=stages).fit(
        reviews.withColumn("label", F.col("rating") - 1).coalesce(1)
    )


class Objective:
    """Elastic-net multinomial log loss over standardised TF-IDF features, with a solver independent of MLlib."""

    def __init__(self, data_dir, training_rows):
        vectors = {
            row["review_id"]: row
            for row in records(run_sql(data_dir, text_sql.HASHED_TERM_COUNTS))
        }
        vectors = [vectors[row["review_id"]] for row in training_rows]
        self.size = n_samples = len(vectors)
        self.targets = np.eye(5)[[row["rating"] - 1 for row in training_rows]]
        self.rows = np.repeat(
            np.arange(n_samples), [len(vector["buckets"]) for vector in vectors]
        )
        self.buckets, self.columns = np.unique(
            [b for vector in vectors for b in vector["buckets"]], return_inverse=True
        )
        idf = np.log((n_samples + 1) / (np.bincount(self.columns) + 1))
        tfidf = (
            np.array([n for vector in vectors for n in vector["counts"]])
            * idf[self.columns]
        )
        sums = np.bincount(self.columns, tfidf)
        sums_of_squares = np.bincount(self.columns, tfidf**2)
        self.deviations = np.sqrt(
            (sums_of_squares - sums**2 / n_samples) / (n_samples - 1)
        )
        self.values = tfidf / self.deviations[self.columns]

    def probabilities(self, weights, intercepts):
        dot_products = [
            np.bincount(self.rows, self.values * w[self.columns], self.size)
            for w in weights
        ]
        logits = np.stack(dot_products, 1) + intercepts
        exp_logits = np.exp(logits - logits.max(1, keepdims=True))
        return exp_logits / exp_logits.sum(1, keepdims=True)

    def __call__(self, weights, intercepts):
        loss = -np.log(
            (self.probabilities(weights, intercepts) * self.targets).sum(1)
        ).mean()
        return loss + 0.001 * (0.8 * np.abs(weights) + 0.1 * weights**2).sum()

    def minimum(self, iterations=800, step_size=0.2):
        """Return the minimum objective value, estimated by accelerated proximal gradient descent."""
        weights = np.zeros((5, len(self.buckets)))
        intercepts = np.zeros(5)
        lookahead_weights = weights
        lookahead_intercepts = intercepts
        for iteration in range(iterations):
            errors = (
                self.probabilities(lookahead_weights, lookahead_intercepts)
                - self.targets
            ) / self.size
            gradient = np.stack(
                [
                    np.bincount(self.columns, self.values * error[self.rows])
                    for error in errors.T
                ]
            )
            unthresholded = lookahead_weights - step_size * (
                gradient + 0.0002 * lookahead_weights
            )
            new_weights = np.sign(unthresholded) * np.maximum(
                np.abs(unthresholded) - step_size * 0.0008, 0
            )
            new_intercepts = lookahead_intercepts - step_size * errors.sum(0)
            momentum = iteration / (iteration + 3)
            lookahead_weights = new_weights + momentum * (new_weights - weights)
            lookahead_intercepts = new_intercepts + momentum * (
                new_intercepts - intercepts
            )
            weights, intercepts = new_weights, new_intercepts
        return self(weights, intercepts)
