"""Deterministic uniform sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortvalue.columns import USER_ID
from cohortvalue.settings import SEED

_HASH_RANGE = 2**64
_OVERSAMPLE_MARGIN = 200


def sample_users(users_df: DataFrame, sample_size: int, seed: int = SEED) -> DataFrame:
    """Sample exactly ``sample_size`` rows from a table with one row per user, or return all rows if it has fewer.

    Selects the users with the smallest seeded hashes, so the sample is independent of partitioning and row order.
    A hash threshold prefilters the scan to about twice the required rows; the probability of keeping too few is
    below 1e-80.
    """
    user_hash = F.xxhash64(F.lit(seed), F.col(USER_ID))
    candidate_fraction = (2 * sample_size + _OVERSAMPLE_MARGIN) / max(
        users_df.count(), 1
    )
    if candidate_fraction < 1:
        users_df = users_df.filter(
            user_hash < int((candidate_fraction - 0.5) * _HASH_RANGE)
        )
    return users_df.orderBy(user_hash, USER_ID).limit(sample_size)
