"""The train/test split shared by all models."""

from pyspark.sql import Column
from pyspark.sql.functions import substring, when

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

# Splitting on the ID's last digit deterministically holds out about 20% of the data and keeps all
# rows of a vessel or document in the same split.
HOLDOUT_ID_SUFFIXES = ("1", "6")


def is_held_out(id_column: str) -> Column:
    """Return whether a vessel or document is held out from training."""
    return substring(id_column, -1, 1).isin(*HOLDOUT_ID_SUFFIXES)


def assign_split_role(id_column: str, is_labelled: Column) -> Column:
    """Return ``role``: ``unlabelled`` if there is no label, ``test`` if held out, else ``train``."""
    split = (
        when(~is_labelled, UNLABELLED)
        .when(is_held_out(id_column), TEST)
        .otherwise(TRAIN)
    )
    return split.alias("role")
