"""A generative label model for labelling functions (LFs) that either flag a document or abstain.

Each document has a latent class: negative, or one of several positive classes, because LFs for different languages flag
very different positives. Given the class, each LF depends on one other, so that correlated LFs are not double-counted
(Ratner et al., "Data programming", 2016; Meilă and Jordan, "Learning with mixtures of trees", 2000).
Expectation maximisation jointly estimates the LFs' flag rates and this dependency tree.
"""

from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS, TOLERANCE = 300, 1e-3

# The prior assumes that 1% of unflagged documents are positive and that each flag is wrong 20% of the time. It counts
# as `_PRIOR_WEIGHT` labelled documents, and keeps LFs that always agree from being explained away as dependent.
_UNFLAGGED_SHARE = 0.01
_FALSE_FLAGS = 0.2
_PRIOR_WEIGHT = 100
_SMOOTHING = 0.1


@dataclass(frozen=True)
class LabelModel:
    """`pairs[k, i, j, a, b]` is the joint probability that the class is `k`, LF `i` votes `a` and LF `j` votes `b`.

    Class 0 is the negative class. LF `j` depends on `parents[j]`, and the first LF is the root of the dependency tree.
    """

    pairs: np.ndarray
    parents: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each LF: the probability that a document it flags is positive."""
        flag_probs = _marginals(self.pairs)[..., 1]
        return 1 - flag_probs[0] / flag_probs.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """The correlation matrix of the LFs, conditioned on the latent class."""
        marginals = _marginals(self.pairs)
        flag_probs = marginals[..., 1]
        class_probs = marginals[:, 0].sum(axis=1)
        covariances = (
            self.pairs[..., 1, 1]
            - np.einsum("ki,kj,k->kij", flag_probs, flag_probs, 1 / class_probs)
        ).sum(axis=0)
        std_devs = np.sqrt(
            (flag_probs * marginals[..., 0] / class_probs[:, None]).sum(axis=0)
        )
        return covariances / np.outer(std_devs, std_devs)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each row of binary votes is positive."""
        return 1 - _softmax(self.log_chances(votes))[0]

    def log_chances(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each class and each row of votes."""
        children = np.arange(1, len(self.parents))
        joint = self.pairs[:, self.parents[children], children]
        log_conditional = np.log(joint / joint.sum(axis=3, keepdims=True))
        log_root = np.log(_marginals(self.pairs)[:, 0, votes[:, 0]])
        return log_root + log_conditional[
            :, children - 1, votes[:, self.parents[children]], votes[:, children]
        ].sum(axis=2)


def fit_label_model(
    votes: np.ndarray, weights: np.ndarray, labels: np.ndarray, positive_kinds: int = 1
) -> LabelModel:
    """Fit the model to weighted rows of votes. `labels` are 0 or 1 for labelled rows and NaN otherwise."""
    prior = posterior = 1 - (1 - _UNFLAGGED_SHARE) * _FALSE_FLAGS ** votes.sum(axis=1)
    prior_fraction = _PRIOR_WEIGHT / (_PRIOR_WEIGHT + weights.sum())
    class_given_positive = _init_latent_classes(votes, weights * prior, positive_kinds)
    for _ in range(MAX_ITERATIONS):
        soft_labels = prior_fraction * prior + (1 - prior_fraction) * np.where(
            np.isnan(labels), posterior, labels
        )
        responsibilities = (1 - soft_labels, *soft_labels * class_given_positive)
        pairs = np.stack(
            [
                _pair_counts(votes, weights * responsibility)
                for responsibility in responsibilities
            ]
        )
        pairs /= pairs[:, 0, 0].sum()
        model = LabelModel(
            pairs, _maximum_spanning_tree(_conditional_mutual_information(pairs))
        )
        log_probs = model.log_chances(votes)
        previous = posterior
        posterior = 1 - _softmax(log_probs)[0]
        class_given_positive = _softmax(log_probs[1:])
        if np.allclose(previous, posterior, rtol=0, atol=TOLERANCE):
            break
    return model


def _init_latent_classes(
    votes: np.ndarray, weights: np.ndarray, num_classes: int
) -> np.ndarray:
    """Greedily seed each positive class from the LF with the highest weighted coverage of rows not yet covered."""
    seeds = []
    for _ in range(num_classes):
        seeds.append(votes[:, (weights @ votes).argmax()])
        weights = weights * (1 - seeds[-1])
    return _softmax(np.log(np.array(seeds) + _UNFLAGGED_SHARE))


def _softmax(logits: np.ndarray) -> np.ndarray:
    scaled = np.exp(logits - logits.max(axis=0))
    return scaled / scaled.sum(axis=0)


def _pair_counts(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Build one class's contingency table for each LF pair, smoothed with a pseudocount that assumes independence."""
    num_lfs = votes.shape[1]
    one_hot = np.stack([1 - votes, votes], axis=2).reshape(len(votes), 2 * num_lfs)
    rates = (weights @ one_hot + _SMOOTHING) / (weights.sum() + 2 * _SMOOTHING)
    counts = (one_hot.T * weights) @ one_hot + _SMOOTHING * np.outer(rates, rates)
    return counts.reshape(num_lfs, 2, num_lfs, 2).transpose(0, 2, 1, 3)


def _marginals(pairs: np.ndarray) -> np.ndarray:
    return pairs[:, :, 0].sum(axis=3)


def _conditional_mutual_information(pairs: np.ndarray) -> np.ndarray:
    """Compute the mutual information of each LF pair, conditioned on the latent class."""
    marginal_product = pairs.sum(axis=4, keepdims=True) * pairs.sum(
        axis=3, keepdims=True
    )
    return (
        pairs * np.log(pairs * pairs.sum(axis=(3, 4), keepdims=True) / marginal_product)
    ).sum(axis=(0, 3, 4))


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return the parent array of a maximum spanning tree rooted at the first LF, using Prim's algorithm."""
    parents = np.zeros(len(edge_weights), int)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
