"""Linear and kernel dimensionality reduction: PCA and Fisher's linear discriminant analysis."""

from dataclasses import asdict

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from fitloom.functions.draws import DEFAULT_SEED
from fitloom.models.base import vector_width
from fitloom.models.numerics import Kernel, KernelMap
from fitloom.operators.cells import sample_vectors
from fitloom.operators.metrics import MAX_CLASSES
from fitloom.operators.moments import (
    Moments,
    eigenpairs,
    normalise_signs,
    vector_moments,
)
from fitloom.runtime.batches import add, apply_matrix_udf, reduce_batches, to_numpy
from fitloom.runtime.frames import (
    ColumnOrName,
    SizeLimitError,
    column,
    create_local_dataframe,
)
from fitloom.runtime.shards import cached_shards, choose_shard_count
from fitloom.runtime.stages import Fitted, Learner, StageParam


class _ProjectionSettings:
    features = StageParam("the column of numeric arrays", "features")
    output = StageParam("name of the column of coordinates", "coordinates")


class ProjectionModel(_ProjectionSettings, Fitted):
    """Adds a column with the centred features projected onto the fitted directions."""

    mean = StageParam("the centre")
    directions = StageParam("one row per coordinate")

    def _transform(self, df):
        s = self.settings
        mean = np.array(s.mean)
        directions = np.reshape(s.directions, (-1, len(s.mean)))
        return df.withColumn(
            s.output,
            apply_matrix_udf(
                lambda rows: (rows - mean) @ directions.T, "array<double>", s.features
            ),
        )


class PrincipalComponentsModel(ProjectionModel):
    """Projects onto orthonormal components, each signed so that its largest-magnitude loading is positive."""

    variances = StageParam("the sample variance along each direction, descending")
    total_variance = StageParam("the sum of the features' sample variances")

    @property
    def n_components(self) -> int:
        return len(self.settings.variances)

    def restore(self, coordinates: ColumnOrName) -> Column:
        """Reconstruct features from their projected coordinates (the inverse transform)."""
        mean = np.array(self.settings.mean)
        directions = np.array(self.settings.directions)
        return apply_matrix_udf(
            lambda rows: rows @ directions + mean, "array<double>", coordinates
        )

    def squared_error(self) -> Column:
        """Return the squared reconstruction error of each row."""
        mean = np.array(self.settings.mean)
        directions = np.array(self.settings.directions)

        def reconstruction_error(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            return ((centred - centred @ directions.T @ directions) ** 2).sum(axis=1)

        return apply_matrix_udf(reconstruction_error, "double", self.settings.features)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return ``loadings``, ``variance``, ``variance_share`` and ``cumulative_share`` for each ``component``."""
        s = self.settings
        ratios = np.array(s.variances) / (s.total_variance or 1.0)
        rows = zip(
            range(len(ratios)), s.directions, s.variances, ratios, ratios.cumsum()
        )
        variance_fields = (
            "variance double, variance_share double, cumulative_share double"
        )
        return create_local_dataframe(
            spark, rows, f"component int, loadings array<double>, {variance_fields}"
        )


class PrincipalComponents(_ProjectionSettings, Learner):
    """Exact PCA from the covariance matrix, computed in a single pass."""

    keep = StageParam(
        "a number of components, or below 1 the share of the variance that they must reach",
        2,
    )

    def solve(self, moments: Moments) -> PrincipalComponentsModel:
        """Fit from precomputed moments, such as those accumulated incrementally from a stream."""
        covariance = moments.scatter / max(moments.count - 1, 1)
        variances, directions = eigenpairs(covariance)
        keep = self.settings.keep
        total_variance = float(np.trace(covariance))
        n_components = (
            int(np.argmax(variances.cumsum() >= keep * total_variance)) + 1
            if keep < 1
            else keep
        )
        return self._model(
            moments.mean,
            directions[:n_components],
            variances[:n_components],
            total_variance,
        )

    def _model(
        self,
        mean: np.ndarray,
        directions: np.ndarray,
        variances: np.ndarray,
        total_variance: float,
    ):
        params = {
            "mean": mean.tolist(),
            "directions": directions.tolist(),
            "variances": variances.clip(0).tolist(),
        }
        return self._fitted(
            PrincipalComponentsModel, total_variance=total_variance, **params
        )

    def moments(self, df: DataFrame) -> Moments:
        """Compute the feature moments in a single pass, so that ``solve`` can reuse them with different settings."""
        moments = vector_moments(df, self.settings.features)
        if moments is None:
            raise ValueError("There are no rows to learn from.")
        return moments

    def _fit(self, df):
        return self.solve(self.moments(df))


class RandomizedComponents(PrincipalComponents):
    """Approximate PCA by randomised subspace iteration (Halko, Martinsson and Tropp, 2011).

    Tasks exchange features-by-components matrices instead of the covariance, so this scales to very wide vectors.
    """

    passes = StageParam(
        "multiplications by the covariance; more give a closer result", 4
    )
    oversampling = StageParam("extra directions carried along", 20)
    seed = StageParam("seed of the starting directions", DEFAULT_SEED)

    def _fit(self, df):
        s = self.settings
        features_df = df.select(column(s.features).alias("features"))
        n_rows = features_df.count()
        n_features = vector_width(df, s.features) if n_rows else 1
        if n_rows < 2:
            return self._model(np.zeros(n_features), np.zeros(0), np.zeros(0), 0.0)
        with cached_shards(
            features_df,
            choose_shard_count(features_df, n_rows, n_features, min_rows=1024),
        ) as shards:
            mean = (
                shards.sum(lambda block: block["features"].sum(axis=0, dtype=float))
                / n_rows
            )
            sketch = np.random.default_rng(s.seed).normal(
                size=(n_features, min(s.keep + s.oversampling, n_features))
            )
            for _ in range(s.passes):
                basis = np.linalg.qr(sketch).Q

                def multiply_by_covariance(block, basis=basis):
                    centred = block["features"] - mean
                    return centred.T @ (centred @ basis) / (n_rows - 1), np.vdot(
                        centred, centred
                    ) / (n_rows - 1)

                sketch, total_variance = shards.sum(multiply_by_covariance)
        variances, rotation = eigenpairs(basis.T @ sketch)
        rank = min(s.keep, n_rows - 1)
        return self._model(
            mean,
            normalise_signs(rotation[:rank] @ basis.T),
            variances[:rank],
            float(total_variance),
        )


class FisherDiscriminant(_ProjectionSettings, Learner):
    """Linear discriminant analysis: finds directions that maximise between-class relative to within-class variance.

    There are at most ``n_classes - 1`` directions, each with unit within-class variance.
    """

    label = StageParam("the column of classes; rows without one are ignored", "label")
    keep = StageParam("the most directions", 2)
    ridge = StageParam(
        "added to every within-class variance, which keeps constant features harmless",
        1.0,
    )

    def _fit(self, df):
        s = self.settings

        def summarise(batch):
            rows = to_numpy(batch[0], float)
            labels = batch[1].dictionary_encode()
            codes = to_numpy(labels.indices)
            names = labels.dictionary.to_pylist()
            sums = {
                name: ((codes == code).sum(), rows[codes == code].sum(axis=0))
                for code, name in enumerate(names)
            }
            return Moments.of(rows), sums

        def merge(left, right):
            if len(left[1].keys() | right[1].keys()) > MAX_CLASSES:
                raise SizeLimitError(f"More than {MAX_CLASSES:,} classes.")
            return add(left, right)

        summary = reduce_batches(
            df.select(column(s.features), column(s.label)).dropna(), summarise, merge
        )
        if summary is None:
            n_features = df.agg(F.max(size(column(s.features)))).collect()[0][0]
            return self._fitted(
                ProjectionModel, mean=[0.0] * (n_features or 1), directions=[]
            )
        moments, class_stats = summary
        offsets = np.array(
            [
                (total / n - moments.mean) * np.sqrt(n / moments.count)
                for n, total in class_stats.values()
            ]
        )
        within_covariance = (
            moments.covariance(ddof=0)
            - offsets.T @ offsets
            + s.ridge * np.eye(len(moments.mean))
        )
        cholesky = np.linalg.cholesky(within_covariance)
        whitened, _, _ = np.linalg.svd(
            np.linalg.solve(cholesky, offsets.T), full_matrices=False
        )
        directions = normalise_signs(np.linalg.solve(cholesky.T, whitened).T)[
            : min(s.keep, len(class_stats) - 1)
        ]
        return self._fitted(
            ProjectionModel, mean=moments.mean.tolist(), directions=directions.tolist()
        )


class KernelComponentsModel(_ProjectionSettings, Fitted):
    """Adds coordinates computed as weighted sums of the kernel values between each row and the landmarks."""

    similarity = StageParam("the kernel's parameters")
    landmarks = StageParam("the kernel's landmarks")
    weights = StageParam("landmarks by coordinates")
    intercepts = StageParam("one per coordinate")

    @classmethod
    def of(
        cls,
        kernel_map: KernelMap,
        weights: np.ndarray,
        intercepts: np.ndarray,
        **columns: str,
    ):
        """Build a model that applies a linear map to the features produced by ``kernel_map``."""
        params = {
            "weights": (kernel_map.whitening @ weights).tolist(),
            "intercepts": intercepts.tolist(),
        }
        return cls(
            similarity=asdict(kernel_map.kernel),
            landmarks=kernel_map.landmarks.tolist(),
            **params,
            **columns,
        )

    def _transform(self, df):
        s = self.settings
        kernel = Kernel(**s.similarity)
        landmarks, weights, intercepts = map(
            np.array, (s.landmarks, s.weights, s.intercepts)
        )
        coordinates = apply_matrix_udf(
            lambda rows: kernel(rows, landmarks) @ weights + intercepts,
            "array<double>",
            s.features,
        )
        return df.withColumn(s.output, coordinates)


class KernelComponents(_ProjectionSettings, Learner):
    """Approximate kernel PCA, computed as PCA on landmark (Nystroem) features."""

    key = StageParam("a unique column, from which the landmarks are drawn")
    keep = StageParam("the number of components", 2)
    kernel = StageParam("linear, poly, rbf or sigmoid", "rbf")
    gamma = StageParam("the kernel's scale", 1.0)
    n_landmarks = StageParam("how many landmarks approximate the kernel", 256)
    seed = StageParam("seed of the landmarks", DEFAULT_SEED)

    def _sample(self, df: DataFrame, vector_col: str) -> np.ndarray:
        s = self.settings
        return sample_vectors(
            df,
            s.key,
            vector_col,
            s.n_landmarks * KernelMap.SAMPLES_PER_LANDMARK,
            s.seed,
        )

    def _fit(self, df):
        s = self.settings
        kernel_map = KernelMap.fit(
            Kernel(s.kernel, s.gamma), self._sample(df, s.features), s.n_landmarks
        )
        moments = reduce_batches(
            df.select(column(s.features)),
            lambda batch: Moments.of(kernel_map(to_numpy(batch[0]))),
        )
        directions = leading_directions(moments, s.keep)
        return KernelComponentsModel.of(
            kernel_map,
            directions,
            -moments.mean @ directions,
            features=s.features,
            output=s.output,
        )

    def fit_inverse(
        self, projected_df: DataFrame, output: str = "restored"
    ) -> KernelComponentsModel:
        """Fit the inverse transform by kernel ridge regression on rows that have both coordinates and features."""
        s = self.settings
        kernel_map = inverse_kernel_map(
            self._sample(projected_df, s.output), s.n_landmarks
        )
        moments = reduce_batches(
            projected_df.select(column(s.output), column(s.features)),
            lambda batch: Moments.of(
                np.hstack([kernel_map(to_numpy(batch[0])), to_numpy(batch[1], float)])
            ),
        )
        weights, intercepts = fit_multi_output_ridge(
            moments, kernel_map.whitening.shape[1]
        )
        return KernelComponentsModel.of(
            kernel_map, weights, intercepts, features=s.output, output=output
        )


def leading_directions(moments: Moments, n_components: int) -> np.ndarray:
    """Return the top ``n_components`` principal directions as columns, zero-padded if there are fewer."""
    directions = eigenpairs(moments.scatter)[1][:n_components].T
    return np.pad(directions, ((0, 0), (0, n_components - directions.shape[1])))


def inverse_kernel_map(coordinates: np.ndarray, n_landmarks: int) -> KernelMap:
    """Fit an RBF feature map, setting gamma to the inverse of the sampled coordinates' total variance."""
    return KernelMap.fit(
        Kernel("rbf", 1 / (float(coordinates.var(axis=0).sum()) or 1.0)),
        coordinates,
        n_landmarks,
    )


def fit_multi_output_ridge(
    moments: Moments, n_inputs: int, alpha: float = 1e-3
) -> tuple[np.ndarray, np.ndarray]:
    """Return ridge weights and intercepts that predict the remaining columns from the first ``n_inputs``."""
    gram = moments.scatter[:n_inputs, :n_inputs] + alpha * np.eye(n_inputs)
    weights = np.linalg.solve(gram, moments.scatter[:n_inputs, n_inputs:])
    return weights, moments.mean[n_inputs:] - moments.mean[:n_inputs] @ weights
