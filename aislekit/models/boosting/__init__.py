"""Multiclass gradient-boosted trees, trained on partitioned data.

Spark ML's boosted trees are binary classifiers and run a job per level of every tree, which for 28 classes,
300 iterations and depth 6 means 50,400 passes over the data. This trainer needs 307:

* All classes share a pass, and are fitted jointly under the softmax loss with the second-order gain of
  Chen and Guestrin (2016). Several fits, such as cross-validation folds, can share a pass too.
* Tree growth is pipelined. A pass computes the leaf values of one iteration and grows the trees of the next
  few by one level. Leaf values are exact Newton steps; a tree's upper splits are chosen a few iterations earlier.
* Split finding uses gradients quantized to integers by stochastic rounding (Shi et al., 2022). Most
  (row, class) pairs round to zero and add no cost. Leaf values use the unquantized gradients.

Map tasks compute gradients from their rows, reduce tasks aggregate them by node and select the splits, and
only the splits are returned to the driver. All sums are integers and all randomness comes from a hash of the
row id, so the model is deterministic regardless of partitioning or task retries.
"""

from aislekit.models.boosting.growth import BoostSettings, Fit, Fitted
from aislekit.models.boosting.training import Booster

__all__ = ["BoostSettings", "Booster", "Fit", "Fitted"]
