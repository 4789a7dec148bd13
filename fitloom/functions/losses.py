"""Per-row losses as column expressions; average them with ``F.avg``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, exp, log, transform, when, zip_with

from fitloom.functions.activations import relu
from fitloom.functions.arrays import total
from fitloom.runtime.frames import ColumnOrName, column

LOG_EPSILON = 1e-7


def log_loss(
    label: ColumnOrName, probabilities: ColumnOrName, epsilon: float = LOG_EPSILON
) -> Column:
    """Compute cross-entropy from a zero-based label and an array of class probabilities."""
    return -log(column(probabilities)[column(label)] + epsilon)


def binary_log_loss(
    label: ColumnOrName, probability: ColumnOrName, epsilon: float = LOG_EPSILON
) -> Column:
    """Compute binary cross-entropy from a 0/1 label and the positive-class probability."""
    return log_loss(
        column(label).cast("int"),
        array(1 - column(probability), column(probability)),
        epsilon,
    )


def signed_margin(label: ColumnOrName, score: ColumnOrName) -> Column:
    """Return the decision score for label 1 and its negation for label 0. Values below 1 violate the margin."""
    return (column(label).cast("int") * 2 - 1) * column(score)


def hinge(label: ColumnOrName, score: ColumnOrName) -> Column:
    """Compute hinge loss from a 0/1 label and a decision score."""
    return relu(1 - signed_margin(label, score))


def multiclass_hinge(label: ColumnOrName, scores: ColumnOrName) -> Column:
    """Sum the one-vs-rest hinge losses over all classes."""
    return total(
        transform(
            column(scores),
            lambda score, class_index: hinge(class_index == column(label), score),
        )
    )


def margin_loss(
    label: ColumnOrName,
    probabilities: ColumnOrName,
    upper=0.9,
    lower=0.1,
    negative_weight=0.5,
) -> Column:
    """Compute the capsule network margin loss.

    Sums the true class's squared shortfall below ``upper`` and the others' weighted squared excess above ``lower``.
    """

    def class_loss(p, class_index):
        negative_loss = F.pow(relu(p - lower), 2) * negative_weight
        return when(class_index == column(label), F.pow(relu(upper - p), 2)).otherwise(
            negative_loss
        )

    return total(transform(column(probabilities), class_loss))


def clipped_quadratic(error: ColumnOrName) -> Column:
    """Compute a Huber-style loss: squared error for ``|error| <= 1``, linear beyond that."""
    abs_error = F.abs(column(error))
    return when(abs_error <= 1, abs_error * abs_error).otherwise(2 * abs_error - 1)


def bernoulli_kl_divergence(target: float, mean_activation: ColumnOrName) -> Column:
    """Compute the Bernoulli divergence ``KL(target || mean_activation)``. Infinite for activations of 0 or 1."""
    q = column(mean_activation)
    divergence = target * log(target / q) + (1 - target) * log((1 - target) / (1 - q))
    return when((q <= 0) | (q >= 1), float("inf")).otherwise(divergence)


def gaussian_kl_divergence(means: ColumnOrName, log_variances: ColumnOrName) -> Column:
    """Compute the KL divergence of a diagonal Gaussian from the standard normal."""
    return total(
        zip_with(
            column(means),
            column(log_variances),
            lambda mu, log_var: (exp(log_var) + mu * mu - 1 - log_var) / 2,
        )
    )
