"""Settings for alternating least squares (ALS) matrix factorization."""

from dataclasses import dataclass


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. See Zhou et al., "Large-Scale Parallel Collaborative Filtering for the Netflix Prize" (2008).

    Attributes:
        n_factors: number of latent factors per user and movie.
        n_iterations: number of iterations, each solving for all user factors and all movie factors in turn.
        reg_param: L2 regularization strength, scaled by each user's or movie's rating count.
        seed: random seed for factor initialization.
        confidence: None to fit explicit ratings, or the confidence scale (alpha) for implicit feedback, as in Hu et al.,
            "Collaborative Filtering for Implicit Feedback Datasets" (2008). A pair with a positive rating then
            has weight ``1 + confidence * rating`` relative to an unobserved pair.
        n_blocks: minimum number of user and movie blocks in Spark ML. Larger inputs get one block per four million
            ratings. The block count also affects factor initialization, so it is independent of cluster size.
    """

    n_factors: int = 20
    n_iterations: int = 10
    reg_param: float = 0.05
    seed: int = 42
    confidence: float | None = None
    n_blocks: int = 8

    def __post_init__(self) -> None:
        if (
            min(self.n_factors, self.n_iterations, self.n_blocks) < 1
            or self.reg_param <= 0
        ):
            raise ValueError(
                f"Factors, iterations, blocks and regularization must all be positive: {self}."
            )
