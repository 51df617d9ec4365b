"""Column names and settings shared by the modelling jobs."""

from platecast.operators.learning.learners import prediction_columns
from platecast.sources.tables import LEVELS, SCORE_COLUMNS

PREDICTION_COLUMNS = prediction_columns(SCORE_COLUMNS)
ACCURACY_COLUMNS = tuple(f"accuracy_{level}" for level in LEVELS)

# Ensembles train on this bucket and above. Lower non-holdout buckets form the validation set for ranking members.
FIRST_TRAINING_BUCKET = 40

# Number of features kept by univariate selection, and the tree hyperparameters for them. With this many sparse
# features, trees need more depth to reach the informative ones.
NUM_SELECTED_FEATURES = 180
WIDE_TREE_PARAMS = {"maxDepth": 7, "minInstancesPerNode": 5}
